"""Table layouts of the warehouse, as column lists and DDL strings."""

from __future__ import annotations

#: Raw inputs, as the load jobs receive them.
PRODUCT_FILE_COLUMNS = ["product_id", "product_name", "product_price", "supplier_id",
                        "supplier_name", "store_id", "store_name", "line_no"]
CUSTOMER_FILE_COLUMNS = ["customer_id", "customer_name", "gender", "line_no"]
ORDER_FEED_COLUMNS = ["order_id", "order_date", "product_id", "quantity_ordered",
                      "customer_id", "file_name", "received_at"]
FEED_TEXT_COLUMNS = ["file_name", "line_no", "line"]

ORDER_FEED_DDL = ("order_id bigint, order_date string, product_id bigint, quantity_ordered int, "
                  "customer_id bigint, file_name string, received_at timestamp_ntz")

#: Dimensions.
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "gender"]
PRODUCT_COLUMNS = ["product_id", "product_name", "product_price", "supplier_id",
                   "supplier_name", "store_id", "store_name"]
STORE_COLUMNS = ["store_id", "store_name"]
SUPPLIER_COLUMNS = ["supplier_id", "supplier_name"]

CUSTOMERS_DDL = "customer_id bigint, customer_name string, gender string"
PRODUCTS_DDL = ("product_id bigint, product_name string, product_price decimal(10,2), "
                "supplier_id bigint, supplier_name string, store_id bigint, store_name string")
STORES_DDL = "store_id bigint, store_name string"
SUPPLIERS_DDL = "supplier_id bigint, supplier_name string"

#: Typed feed rows.
TYPED_FEED_COLUMNS = ["order_id", "order_date", "product_id", "quantity_ordered",
                      "customer_id", "file_name", "received_at"]

#: The denormalised sales fact: one row per loaded order line.
FACT_COLUMNS = ["customer_id", "customer_name", "gender", "product_id", "product_name",
                "price", "supplier_id", "supplier_name", "store_id", "store_name",
                "order_id", "order_date", "quantity_ordered", "total_sales"]
FACT_DDL = ("customer_id bigint, customer_name string, gender string, product_id bigint, "
            "product_name string, price decimal(10,2), supplier_id bigint, supplier_name string, "
            "store_id bigint, store_name string, order_id bigint, order_date timestamp_ntz, "
            "quantity_ordered int, total_sales decimal(21,2)")
#: The stored fact adds its partition column.
STORED_FACT_COLUMNS = FACT_COLUMNS + ["order_year"]
STORED_FACT_DDL = FACT_DDL + ", order_year int"

REJECT_COLUMNS = TYPED_FEED_COLUMNS + ["missing_product", "missing_customer"]
