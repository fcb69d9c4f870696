"""A small invented warehouse, small enough to check by hand.

Made up for the tests: a customer file with a quoted comma and a repeated
key, a product file with a repeated key and one supplier id under two names,
and a feed with a repeated line, an extra field and two unknown keys.
"""

from __future__ import annotations

import datetime as dt

CUSTOMER_LINES = [
    (1, "Ada", "Female", 2),
    (2, "Lee, Sam", "Male", 3),
    (2, "Duplicate", "Male", 4),
]

PRODUCT_LINES = [
    (10, "Lamp", "10.00$", 1, "North Co", 1, "Store A", 2),
    (5, "Desk", "20.25$", 1, "Other Co", 1, "Store A", 3),
    (7, "Mug", "5.00$", 2, "Cups, Inc.", 2, "Store B", 4),
    (10, "Lamp copy", "99.00$", 1, "North Co", 1, "Store A", 5),
]

#: Feed CSV text, CRLF line ends, as uploaded.
FEED_TEXT = (
    "order,date,product,quantity,customer\r\n"
    "1,1/5/2019 9:30,5,2,1\r\n"
    "1,1/5/2019 9:30,10,1,1\r\n"
    "1,1/5/2019 9:30,10,1,1\r\n"
    "2,01/07/2019 14:00,7,1,2\r\n"
    "\r\n"
    "3,1/7/2019 18:00,7,1,2,extra\r\n"
    "4,7/1/2019 0:00,5,1,2\r\n"
    "4,7/1/2019 0:00,10,7,2\r\n"
    "5,12/31/2019 23:59,7,10,1\r\n"
    "6,1/1/2020 8:00,7,1,1\r\n"
    "7,3/1/2019 8:00,99,1,1\r\n"
    "8,3/1/2019 8:00,7,1,99\r\n"
)

CUSTOMER_DDL = "customer_id bigint, customer_name string, gender string, line_no bigint"
PRODUCT_DDL = ("product_id bigint, product_name string, product_price string, supplier_id bigint, "
               "supplier_name string, store_id bigint, store_name string, line_no bigint")
FEED_DDL = ("order_id bigint, order_date string, product_id bigint, quantity_ordered int, "
            "customer_id bigint, file_name string, received_at timestamp_ntz")


def feed_rows():
    rows = []
    for i, line in enumerate(FEED_TEXT.split("\r\n")[1:]):
        if not line.strip():
            continue
        f = line.split(",")
        rows.append((int(f[0]), f[1], int(f[2]), int(f[3]), int(f[4]), "feed_1.csv",
                     dt.datetime(2020, 2, 1) + dt.timedelta(minutes=i)))
    return rows


def feed_text_rows(file_name="upload_1.csv"):
    lines = FEED_TEXT.split("\n")
    return [(file_name, i + 1, line) for i, line in enumerate(lines) if line != ""]


def frames(spark):
    return (spark.createDataFrame(CUSTOMER_LINES, CUSTOMER_DDL),
            spark.createDataFrame(PRODUCT_LINES, PRODUCT_DDL),
            spark.createDataFrame(feed_rows(), FEED_DDL))
