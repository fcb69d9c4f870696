"""Forecasts of monthly product demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months of sales that a forecast learns from, and months ahead that it covers.
HISTORY, AHEAD = 36, 6

#: How much of the seasonal swing seen in past years is expected again: 0 none, 1 all. Few
#: very large orders can make a past month look like a season.
SEASON_TRUST = 0.75


def _first_of_month(year: int, month: int) -> dt.date:
    return dt.date(year + (month - 1) // 12, (month - 1) % 12 + 1, 1)


def product_demand_forecast(fact: DataFrame, cut: dt.date = dt.date(2020, 7, 1)) -> DataFrame:
    """Expected units of every product for each of the six months from ``cut`` on, with the actual units beside them.

    Each product's demand is its own share of all units sold in the last three years. That
    share applies to a level and a season that all products have in common: the mean month
    of the last half year, and how the coming calendar months compared with the half year
    before them in earlier years. Single products sell too few units a month to show a
    season of their own. Returns subtract; a product never gets a forecast below 0.

    Only rows before ``cut`` are learned from. There is a row for every product with such
    a row, also when it has not sold for long.
    """
    # Months are numbered from the cut on: 0 is the first to forecast, -1 the last known one.
    month = ((F.year("order_date") - cut.year) * 12 + F.month("order_date") - cut.month).alias("month")
    months = fact.groupBy("product_id", month).agg(F.sum("quantity_ordered").alias("units"))
    recent = F.when(F.col("month").between(-HISTORY, -1), F.col("units"))
    products = (months.where(F.col("month") < AHEAD).groupBy("product_id").agg(
        F.coalesce(F.sum(recent), F.lit(0)).alias("sold"), F.min("month").alias("first"),
        *[F.coalesce(F.sum(F.when(F.col("month") == i, F.col("units"))), F.lit(0)).cast("bigint").alias(f"actual{i}") for i in range(AHEAD)])
        .where(F.col("first") < 0))

    known = months.where(F.col("month").between(-HISTORY, -1)).groupBy("month").agg(F.sum("units").alias("units"))
    total = {row["month"]: row["units"] for row in known.collect()}  # at most HISTORY rows
    every, level = sum(total.values()), sum(total.get(i, 0) for i in range(-AHEAD, 0)) / AHEAD

    def season(ahead: int) -> float:
        past = [(total.get(ahead - back, 0), sum(total.get(i - back, 0) for i in range(-AHEAD, 0)) / AHEAD) for back in (12, 24)]
        ratios = [units / before for units, before in past if units > 0 and before > 0]
        return (sum(ratios) / len(ratios)) ** SEASON_TRUST if ratios else 1.0

    share = F.greatest(F.col("sold"), F.lit(0)) / F.lit(float(max(every, 1)))
    return products.select("product_id", F.inline(F.array(*[
        F.struct(F.lit(_first_of_month(cut.year, cut.month + i)).alias("month"),
                 (share * max(level, 0) * season(i)).alias("forecast_units"), F.col(f"actual{i}").alias("actual_units"))
        for i in range(AHEAD)])))
