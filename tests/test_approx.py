"""Approximate reports against brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from retailstar.functions.columns import calendar_part
from retailstar.plans import reports
from retailstar.plans.star import star_from_tables


def test_distinct_customers_within_bounds(spark, data_root):
    star = star_from_tables(spark, f"{data_root}/sf0.01")
    est = {(r[0], r[1], r[2]): r[3] for r in
           reports.approx_distinct_customers_by_store_quarter(star).collect()}
    exact = {(r[0], r[1], r[2]): r[3] for r in star.fact.groupBy(
        "store_id", calendar_part("order_date", "year"), calendar_part("order_date", "quarter"))
        .agg(F.count_distinct("customer_id")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 100:
            assert est[key] == n, key
        else:
            assert abs(est[key] - n) <= 0.05 * n, key


def test_quantiles_are_store_values_near_exact_ranks(spark, data_root):
    star = star_from_tables(spark, f"{data_root}/sf0.01")
    got = reports.approx_line_total_quantiles(star).collect()
    values = {}
    for r in star.fact.select("store_id", F.col("total_sales").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    for row in got:
        vals = sorted(values[row["store_id"]])
        n = len(vals)
        assert row["lines"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "not an actual value"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
