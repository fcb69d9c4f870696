"""Plan shape: no Python evaluation or Cartesian products, dimensions broadcast only when measured small."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.operators import enrich, pairs
from retailstar.operators.joins import lookup_join, measured_bytes
from retailstar.plans import jobs, reports
from retailstar.plans.star import Star
from retailstar.sources import sinks

PLANNED = ["enrich_transactions", "top_product_revenue", "store_quarterly_growth",
           "supplier_contribution", "monthly_revenue_volatility", "product_affinity",
           "yearly_revenue_rollup", "product_sales_spikes", "monthly_top_products",
           "cross_order_pair_frequency", "feed_reconciliation", "dropped_dimension_lines",
           "uploaded_line_quarantine", "approx_distinct_customers_by_store_quarter"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian_operators(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_feed_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.top_product_revenue(spark, f"{data_root}/sf0.001"))
    feed_scan = [line for line in plan.splitlines() if "order_feed.parquet" in line][0]
    assert "file_name" not in feed_scan and "received_at" not in feed_scan


def test_broadcast_only_under_the_measured_limit(spark):
    facts = spark.range(100).withColumnRenamed("id", "k")
    dim = spark.createDataFrame([(i, "x" * 50) for i in range(10)], "k bigint, name string")
    size = measured_bytes(dim)
    assert size >= 10 * 50
    small = lookup_join(facts, dim, "k", "inner", limit=size)
    large = lookup_join(facts, dim, "k", "inner", limit=size - 1)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in large._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name", ["product_sales_spikes", "order_product_pairs"])
def test_shared_subtree_runs_once(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "ReusedExchange" in _plan(df)


def test_feed_is_shuffled_for_large_customer_tables_without_product_names(spark, data_root):
    products, customers = (jobs.dimensions.load_products(jobs.tables.product_file(spark, f"{data_root}/sf0.001")),
                           jobs.dimensions.load_customers(jobs.tables.customer_file(spark, f"{data_root}/sf0.001")))
    typed = enrich.type_transactions(jobs.tables.order_feed(spark, f"{data_root}/sf0.001"), keep_text=True)
    for feed in (enrich.classify_feed(typed, products, customers, True, False),
                 enrich.enrich_transactions(typed, products, customers, True, False)):
        joins = [line for line in feed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
        assert "product_id" in joins[0] and "customer_id" in joins[1]


def test_only_malformed_rows_keep_their_order_time_text(spark, data_root):
    star = jobs.star_from_tables(spark, f"{data_root}/sf0.001")
    typed = enrich.type_transactions(jobs.tables.order_feed(spark, f"{data_root}/sf0.001"), keep_text=True)
    kept = enrich.classify_feed(typed, star.products, star.customers, True, True).where("order_date_text IS NOT NULL")
    assert [row[0] for row in kept.select("outcome").distinct().collect()] == [enrich.MALFORMED]


def test_partitions_are_written_without_sorting(spark, scratch):
    """Rows of two years take turns; more years than are written side by side arrive whole, too."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with sinks.side_by_side(spark):
        assert int(spark.conf.get(name)) == sinks.OPEN_PARTITIONS
    assert spark.conf.get(name) == before
    values = {field: F.lit(None) for field in schemas.FACT_COLUMNS} | {
        "order_id": F.col("id"), "order_date": F.make_date(1990 + F.col("id") % 40, F.lit(1), F.lit(1))}
    empty = spark.createDataFrame([], schemas.FACT_DDL).schema
    fact = spark.range(0, 200, 1, 1).select(*[values[field.name].cast(field.dataType).alias(field.name) for field in empty])
    sinks.append_fact_files(fact, f"{scratch}/fact")
    stored = spark.read.parquet(f"{scratch}/fact")
    assert stored.groupBy("order_year").count().where("count = 5").count() == 40
    assert stored.where("order_year = year(order_date)").count() == 200


def test_products_of_an_order_are_paired_without_a_join(spark):
    """Rows without an order or product make no pair."""
    lines = spark.createDataFrame([(1, 3), (1, 2), (1, 2), (1, 5), (None, 2), (None, 3), (2, 2), (2, None)], "order_id long, product_id long")
    found = pairs.cross_order_pairs(lines)
    assert "Join" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [(2, 3, 1), (2, 5, 1), (3, 5, 1)]
    assert sorted(map(tuple, pairs.order_product_pairs(lines).collect())) == [(1, 2, 3, 2), (1, 2, 5, 2), (1, 3, 5, 1)]


def test_cohorts_are_found_without_a_join(spark):
    fact = spark.createDataFrame([], schemas.FACT_DDL)
    assert "Join" not in _plan(reports.customer_cohort_retention(Star(None, None, None, None, fact)))


def test_products_of_orders_are_not_merged_into_few_tasks(spark):
    lines = spark.createDataFrame([(1, 3), (1, 2)], "order_id long, product_id long")
    found = pairs.order_product_pairs(lines)
    assert "REPARTITION_BY_NUM" in _plan(found) and "REPARTITION_BY_COL" not in _plan(found)


def test_affinity_spreads_the_products_of_orders(spark, data_root):
    assert "REPARTITION_BY_NUM" in _plan(jobs.product_affinity(spark, f"{data_root}/sf0.001"))


def _customer_star(spark):
    """Made-up sales: customer 1 has a repeated line and one without an order, and a null customer buys once."""
    lines = [(1, 7, 2, 5, 3), (1, 7, 2, 5, 3), (1, 8, 1, 6, 1), (1, None, 1, 4, 2), (2, 9, 3, 5, 5), (None, 9, 3, 5, 4)]
    sales = spark.createDataFrame(lines, "customer_id long, order_id long, day int, product_id long, total int")
    values = {"order_date": F.make_date(F.lit(2020), F.lit(1), F.col("day")), "store_id": F.lit(1), "total_sales": F.col("total")}
    empty = spark.createDataFrame([], schemas.FACT_DDL).schema
    return Star(None, None, None, None, sales.select(*[
        values.get(field.name, F.col(field.name) if field.name in sales.columns else F.lit(None)).cast(field.dataType).alias(field.name)
        for field in empty]))


def test_segments_sum_up_orders_spread_over_tasks(spark):
    found = reports.customer_segments(_customer_star(spark))
    assert {(row.customer_id, row.last_order.day, row.orders, row.revenue) for row in found.collect()} == {
        (1, 2, 2, 9.0), (2, 3, 1, 5.0), (None, 3, 1, 4.0)}
    assert "REPARTITION_BY_NUM" in _plan(reports.customer_orders(_customer_star(spark).fact, F.max("order_date")))


def test_first_purchases_are_found_within_orders_first(spark):
    found = reports.customer_first_purchase(_customer_star(spark))
    assert "REPARTITION_BY_NUM" in _plan(found)
    assert {(row.customer_id, row.first_order_id, row.first_product_id, row.lines, row.orders) for row in found.collect()} == {
        (1, None, 4, 4, 2), (2, 9, 5, 1, 1), (None, 9, 5, 1, 1)}
