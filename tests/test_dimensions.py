"""Keyed loads, derived dimensions, conflicts and merges."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from retailstar.plans import jobs
from retailstar.operators import dimensions
from tests import golden


def test_keep_first_follows_line_order_not_arrival(spark):
    lines = spark.createDataFrame([(7, "late", 9), (7, "early", 3), (8, None, 1), (7, "mid", 5)],
                                  "k bigint, v string, line_no bigint").repartition(3)
    got = sorted(map(tuple, dimensions.keep_first_per_key(lines, ["k"], "line_no").collect()))
    assert got == [(7, "early"), (8, None)]


def test_customers_copied_exactly(spark):
    lines = spark.createDataFrame([(1, "  Ada ", " Female", 4), (1, "Ada", "Female", 9), (2, "", None, 2)],
                                  golden.CUSTOMER_DDL)
    got = sorted(map(tuple, dimensions.load_customers(lines).collect()))
    assert got == [(1, "  Ada ", " Female"), (2, "", None)]


def test_store_with_two_names_fails(spark):
    lines = spark.createDataFrame(
        [(1, "A", "1$", 1, "S", 1, "Store A", 1), (2, "B", "1$", 1, "S", 1, "Store A ", 2)],
        golden.PRODUCT_DDL)
    products = dimensions.load_products(lines)
    with pytest.raises((PySparkException, Py4JJavaError)):
        dimensions.derive_stores(products).collect()
    conflicts = dimensions.store_name_conflicts(products).collect()
    assert [(r["store_id"], r["name_count"], r["names"]) for r in conflicts] == [
        (1, 2, ["Store A", "Store A "])]


def test_suppliers_take_lowest_product_and_conflicts_list_names(spark):
    _, product_file, _ = golden.frames(spark)
    products = dimensions.load_products(product_file)
    assert sorted(map(tuple, dimensions.derive_suppliers(products).collect())) == [
        (1, "Other Co"), (2, "Cups, Inc.")]
    conflicts = [tuple(r) for r in dimensions.supplier_name_conflicts(products).collect()]
    assert conflicts == [(1, 2, ["North Co", "Other Co"], "Other Co")]


def test_dropped_lines_and_their_law(spark):
    customer_file, product_file, _ = golden.frames(spark)
    dropped = dimensions.dropped_dimension_lines(customer_file, product_file).collect()
    assert sorted(map(tuple, dropped)) == [("customer_file", 4, 2, 3), ("product_file", 5, 10, 2)]
    kept = dimensions.load_customers(customer_file).count()
    assert kept + sum(1 for r in dropped if r["source"] == "customer_file") == customer_file.count()


def test_merge_keeps_existing_rows_and_is_idempotent(spark):
    _, product_file, _ = golden.frames(spark)
    existing = dimensions.load_products(product_file.where("line_no <= 3"))
    delivery = product_file.where("line_no > 3")
    once = dimensions.merge_delivery(existing, delivery, "product_id", dimensions.load_products)
    twice = dimensions.merge_delivery(once, delivery, "product_id", dimensions.load_products)
    full = dimensions.load_products(product_file)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, full.collect()))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, full.collect()))
    lamp = [r for r in once.collect() if r["product_id"] == 10][0]
    assert lamp["product_price"] == Decimal("10.00")


def test_two_names_of_a_store_stop_only_what_needs_stores(spark, scratch):
    # Made-up files in which store 1 has two names.
    spark.sql("select 1L product_id, 'Desk' product_name, '5$' product_price, 1L supplier_id, 'S' supplier_name, "
              "1L store_id, 'A' store_name, 1L line_no union all select 2, 'Lamp', '3$', 1, 'S', 1, 'B', 2"
              ).write.parquet(f"{scratch}/product_file.parquet")
    spark.sql("select 1L customer_id, 'Ada' customer_name, 'Female' gender, 1L line_no").write.parquet(f"{scratch}/customer_file.parquet")
    spark.sql("select 1L order_id, '1/5/2019 9:30' order_date, 1L product_id, 2 quantity_ordered, 1L customer_id, "
              "'f' file_name, timestamp_ntz'2019-01-05 10:00:00' received_at").write.parquet(f"{scratch}/order_feed.parquet")
    assert jobs.enrich_transactions(spark, scratch).count() == 1
    assert jobs.top_product_revenue(spark, scratch).first().revenue == 10
    with pytest.raises(Exception, match="two or more names"):
        jobs.derive_stores(spark, scratch).collect()
