"""Warehouse build, fact appends and the CSV copy."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest

from retailstar import schemas
from retailstar.operators import dimensions
from retailstar.plans import warehouse
from retailstar.plans.star import star_from_catalog
from retailstar.sources import sinks
from tests import golden


def _fact_row(name, gender, price, qty):
    return (1, name, gender, 5, "Desk", Decimal(price), 1, 'Cups, "Inc."', 1, "Café ", 9,
            dt.datetime(2019, 1, 5, 9, 30), qty, Decimal(price) * qty)


def test_csv_copy_reads_back_byte_for_byte(spark, scratch):
    # Made-up names with commas, quotes, blanks, non-ASCII letters, empty and null text.
    rows = [_fact_row("  Lee, Sam ", "Female", "20.25", 2), _fact_row("", None, "-3.50", 1),
            _fact_row('Ada "A" Ö', "", "0.00", 0)]
    fact = spark.createDataFrame(rows, schemas.FACT_DDL)
    path = f"{scratch}/csv"
    sinks.export_fact_csv(fact, path)
    sinks.export_fact_csv(fact, path)
    back = sorted(map(tuple, sinks.read_fact_csv(spark, path).collect()), key=str)
    assert len(back) == 3
    with open(sorted(glob.glob(f"{path}/part-*.csv"))[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(c.upper() for c in schemas.FACT_COLUMNS)
    by_name = {r[1]: r for r in back}
    lee = by_name["  Lee, Sam "]
    assert lee[5] == "20.25" and lee[13] == "40.50" and lee[11] == "2019-01-05 09:30:00"
    assert lee[7] == 'Cups, "Inc."' and lee[9] == "Café "
    empty = by_name[""]
    assert empty[2] is None and empty[5] == "-3.50" and empty[13] == "-3.50"
    assert by_name['Ada "A" Ö'][2] == ""


def test_loads_store_compact_files(spark, scratch):
    customer_file, product_file, feed = golden.frames(spark)
    warehouse.build_warehouse(spark, customer_file, product_file, "compact_wh", scratch, reset=True)
    outputs = warehouse.LoadOutputs("compact_wh.sales_fact", *[f"{scratch}/{name}" for name in ("rejects", "quarantine", "csv", "staging")])
    warehouse.load_sales_fact(feed, star_from_catalog(spark, "compact_wh"), outputs)
    sinks.deliver_fact(spark.createDataFrame([_fact_row("Ada", None, "1.00", 1)], schemas.FACT_DDL), "compact_wh.sales_fact", "again")
    for folder in ("staging", "gen-*/sales_fact/delivery=append-*", "gen-*/sales_fact/delivery=again"):
        files = glob.glob(f"{scratch}/{folder}/**/*.parquet", recursive=True)
        assert files and all(name.endswith(".zstd.parquet") for name in files)
    copies = glob.glob(f"{scratch}/csv/part-*")
    assert copies and all(name.endswith(".csv.gz") for name in copies)
    assert sinks.read_fact_csv(spark, outputs.csv_path).count() == 9


def test_build_warehouse_reset_and_fact_appends(spark, scratch):
    customer_file, product_file, feed = golden.frames(spark)
    db = "golden_wh"
    counts = dict(map(tuple, warehouse.build_warehouse(spark, customer_file, product_file, db,
                                                       scratch, reset=True).collect()))
    assert counts == {"customers": 2, "products": 3, "stores": 2, "suppliers": 2, "sales_fact": 0}
    with pytest.raises(RuntimeError):
        warehouse.build_warehouse(spark, customer_file, product_file, db, scratch, reset=False)
    again = dict(map(tuple, warehouse.build_warehouse(spark, customer_file, product_file, db,
                                                      scratch, reset=True).collect()))
    assert again == counts
    star = star_from_catalog(spark, db)
    def outputs(run):
        return warehouse.LoadOutputs(f"{db}.sales_fact", f"{scratch}/rejects", f"{scratch}/quarantine",
                                     f"{scratch}/csv", f"{scratch}/staging-{run}")
    first = warehouse.load_sales_fact(feed, star, outputs(1))
    assert (first.rows_loaded, first.rows_rejected, first.rows_malformed) == (9, 2, 0)
    warehouse.load_sales_fact(feed, star, outputs(2))
    spark.catalog.refreshTable(f"{db}.sales_fact")
    stored = spark.table(f"{db}.sales_fact")
    assert stored.count() == 18
    assert sorted(r["order_year"] for r in stored.select("order_year").distinct().collect()) == [2019, 2020]
    plan = stored.where("order_year = 2019")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert spark.read.parquet(f"{scratch}/rejects").count() == 4
    assert sinks.read_fact_csv(spark, f"{scratch}/csv").count() == 9


def test_store_conflict_fails_before_writing(spark, scratch):
    customer_file, product_file, _ = golden.frames(spark)
    bad = product_file.union(spark.createDataFrame(
        [(11, "Shelf", "1$", 3, "X", 1, "Store A2", 9)], golden.PRODUCT_DDL))
    with pytest.raises(Exception):
        warehouse.build_warehouse(spark, customer_file, bad, "golden_bad", scratch, reset=True)
    assert not spark.catalog.tableExists("golden_bad.products")


def test_merge_delivery_into_tables_in_place(spark, scratch):
    customer_file, product_file, _ = golden.frames(spark)
    db = "golden_merge"
    warehouse.build_warehouse(spark, customer_file.where("line_no <= 2"),
                              product_file.where("line_no <= 3"), db, scratch, reset=True)
    for _ in range(2):
        customers = warehouse.merge_into_dimension(
            spark, db, "customers", customer_file.where("line_no > 2"), "customer_id",
            dimensions.load_customers)
        products = warehouse.merge_into_dimension(
            spark, db, "products", product_file.where("line_no > 3"), "product_id",
            dimensions.load_products)
    assert sorted(map(tuple, customers.collect())) == [(1, "Ada", "Female"), (2, "Lee, Sam", "Male")]
    names = sorted(r["product_name"] for r in products.collect())
    assert names == ["Desk", "Lamp", "Mug"]
    warehouse.rederive_stores_and_suppliers(spark, db, scratch)
    assert sorted(map(tuple, spark.table(f"{db}.stores").collect())) == [(1, "Store A"), (2, "Store B")]
    assert sorted(map(tuple, spark.table(f"{db}.suppliers").collect())) == [(1, "Other Co"), (2, "Cups, Inc.")]
