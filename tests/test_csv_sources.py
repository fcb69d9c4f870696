"""Loading the dimension and feed CSV files themselves."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from retailstar.operators import dimensions, enrich
from tests import golden

# Made-up CSV files mirroring the golden rows; the product file ends lines with CRLF.
CUSTOMERS_CSV = 'id,name,gender\n1,Ada,Female\n2,"Lee, Sam",Male\n2,Duplicate,Male\n'
PRODUCTS_CSV = ("id,name,price,supplier,supplier_name,store,store_name\r\n"
                "10,Lamp,10.00$,1,North Co,1,Store A\r\n"
                "5,Desk,20.25$,1,Other Co,1,Store A\r\n"
                '7,Mug,5.00$,2,"Cups, Inc.",2,Store B\r\n'
                "10,Lamp copy,99.00$,1,North Co,1,Store A\r\n")


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)
    return folder


def test_fail_mode_stops_on_a_malformed_row(spark):
    # Made-up feed row with an unreadable order time.
    bad = spark.createDataFrame([(1, "n/a", 5, 1, 1, "f.csv", None)], golden.FEED_DDL)
    with pytest.raises((PySparkException, Py4JJavaError)):
        enrich.type_transactions(bad, on_error="fail").collect()
    assert enrich.type_transactions(bad).first()["malformed"] is True
