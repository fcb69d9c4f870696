"""Repairs of the small hand-checked warehouse, also after a stop midway."""

from __future__ import annotations

import subprocess
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.operators import dimensions
from retailstar.plans import maintenance, warehouse
from retailstar.plans.star import star_from_catalog
from tests import golden


@pytest.fixture
def loaded(spark, scratch):
    """A warehouse into which the small feed was loaded; returns its database, outputs and feed."""
    customer_file, product_file, feed = golden.frames(spark)
    database = "golden_" + scratch.rsplit("-", 1)[-1].lower()
    warehouse.build_warehouse(spark, customer_file, product_file, database, scratch)
    return database, load(spark, scratch, database, feed, 1), feed


def load(spark, scratch, database, feed, number):
    outputs = warehouse.LoadOutputs(f"{database}.sales_fact", f"{scratch}/rejects", f"{scratch}/quarantine", f"{scratch}/csv",
                                    f"{scratch}/staging-{number}")
    warehouse.load_sales_fact(feed, star_from_catalog(spark, database), outputs)
    spark.catalog.refreshTable(outputs.fact_table)
    return outputs


def rows(spark, outputs):
    return Counter(tuple(row) for row in spark.table(outputs.fact_table).select(*schemas.STORED_FACT_COLUMNS).collect())


def stop_after_plan(monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped midway")
    monkeypatch.setattr(maintenance, "finish_replacements", stop)


def test_compaction_keeps_rows_and_survives_a_stop(spark, scratch, loaded, monkeypatch):
    database, outputs, feed = loaded
    for number in range(2, 5):
        load(spark, scratch, database, feed.repartition(4), number)
    before = rows(spark, outputs)
    stored, partitions = spark.table(outputs.fact_table), maintenance._partitions(spark, outputs.fact_table, None)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        stop_after_plan(patched)
        maintenance.replace_years(stored.select(*schemas.STORED_FACT_COLUMNS), outputs.fact_table, partitions, scratch)
    assert rows(spark, outputs) == before and len(partitions) == 8
    got = {row.order_year: (row.row_count, row.files) for row in maintenance.compact_fact(spark, outputs.fact_table, scratch).collect()}
    assert got == {2019: (32, 1), 2020: (4, 1)} and rows(spark, outputs) == before
    load(spark, scratch, database, feed, 5)
    assert sum(rows(spark, outputs).values()) == 45


def test_reload_replaces_one_year(spark, scratch, loaded):
    database, outputs, feed = loaded
    once = rows(spark, outputs)
    load(spark, scratch, database, feed, 2)
    for _ in range(2):
        maintenance.reload_year(feed, star_from_catalog(spark, database), outputs.fact_table, scratch, 2019)
        assert rows(spark, outputs) == Counter({row: n * (1 if row[-1] == 2019 else 2) for row, n in once.items()})


def test_corrected_products_change_their_past_sales(spark, scratch, loaded, monkeypatch):
    database, outputs, _ = loaded
    before = rows(spark, outputs)
    lines = [(7, "Cup", "-6.50$", None, None, 2, "Store B", 9), (7, "Late", "1$", 1, "x", 1, "x", 10), (99, "New", "1$", 1, "x", 5, "x", 11)]
    clash = spark.createDataFrame([(7, "Cup", "6$", 2, "x", 1, "Store B", 9)], golden.PRODUCT_DDL)
    with pytest.raises(Exception, match="two or more names"):
        maintenance.correct_products(clash, database, scratch)
    assert rows(spark, outputs) == before

    corrected = spark.createDataFrame(lines, golden.PRODUCT_DDL)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(warehouse, "replace_table", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped midway")))
        maintenance.correct_products(corrected, database, scratch)
    for _ in range(2):
        maintenance.correct_products(corrected, database, scratch)
        expected = Counter()
        for row, n in before.items():
            new = (*row[:4], "Cup", Decimal("-6.50"), None, None, 2, "Store B", *row[10:13], Decimal("6.50") * row[12], row[14])
            expected[new if row[3] == 7 else row] += n
        assert rows(spark, outputs) == expected
        assert {row.product_id: row.product_name for row in spark.table(f"{database}.products").collect()} == {5: "Desk", 7: "Cup", 10: "Lamp"}
        assert {row.supplier_id for row in spark.table(f"{database}.suppliers").collect()} == {1, None}


def test_replay_loads_each_row_once(spark, scratch, loaded):
    database, outputs, feed = loaded
    rejects, before = f"{database}.rejects", sum(rows(spark, outputs).values())
    maintenance.register_rejects(spark, rejects, outputs.reject_path)
    warehouse.merge_into_dimension(spark, database, "customers", spark.createDataFrame([(99, "New", None, 9)], golden.CUSTOMER_DDL),
                                   "customer_id", dimensions.load_customers)
    star = star_from_catalog(spark, database)
    tried = {row.order_id: tuple(row[-4:]) for row in maintenance.replay_rejects(spark, rejects, star, outputs.fact_table, scratch).collect()}
    assert {key: (*value[:3], value[3] and float(value[3])) for key, value in tried.items()} == {
        7: (True, False, False, None), 8: (False, False, True, 5.0)}
    for _ in range(2):
        assert sum(rows(spark, outputs).values()) == before + 1 and [row.order_id for row in spark.table(rejects).collect()] == [7]
        maintenance.replay_rejects(spark, rejects, star, outputs.fact_table, scratch)


def test_erased_customer_is_in_no_file(spark, scratch, loaded):
    database, outputs, feed = loaded
    before = rows(spark, outputs)
    listed = spark.createDataFrame([(2,), (None,), (2,)], "customer_id long")
    folders = {"rejects": outputs.reject_path, "quarantine": outputs.quarantine_path, "staging": outputs.staging_path}
    for _ in range(2):
        maintenance.erase_customers(listed, database, folders, outputs.csv_path, scratch)
        expected = Counter()
        for row, n in before.items():
            expected[(None, None, None, *row[3:]) if row[0] == 2 else row] += n
        assert rows(spark, outputs) == expected
        assert [row.customer_id for row in spark.table(f"{database}.customers").collect()] == [1]
        assert Counter(row.CUSTOMER_NAME for row in spark.read.options(header=True).csv(outputs.csv_path).collect()) == {"Ada": 5, None: 4}
    holding = subprocess.run(["grep", "-rl", "Lee, Sam", scratch], capture_output=True, text=True).stdout.split()
    assert not holding
    assert spark.read.parquet(outputs.staging_path).where(F.col("customer_name") == "Lee, Sam").count() == 0
