"""Audits of the inputs and of a load: what was loaded, rejected, repeated, late or unreadable.

None of these change what a load keeps; they report on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.columns import parse_order_date, with_order_time
from retailstar.operators import enrich
from retailstar.operators.analytics import money
from retailstar.plans.star import Star


def feed_reconciliation(order_feed: DataFrame, star: Star) -> DataFrame:
    """Per feed file: rows delivered, loaded, rejected for unknown keys and malformed, and revenue loaded."""
    typed = enrich.type_transactions(order_feed)
    classified = enrich.classify_feed(typed, star.products.select("product_id", "product_price"),
                                      star.customers.select("customer_id"),
                                      star.small("products"), star.small("customers"))
    loaded = F.col("outcome") == enrich.LOADED
    line_total = F.abs(F.col("product_price")) * F.col("quantity_ordered")
    grouped = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count(F.when(loaded, F.lit(1))).alias("loaded_rows"),
        F.count(F.when(F.col("outcome") == enrich.REJECTED, F.lit(1))).alias("rejected_rows"),
        F.count(F.when(F.col("outcome") == enrich.MALFORMED, F.lit(1))).alias("malformed_rows"),
        F.sum(F.when(loaded, line_total)).alias("__revenue"))
    return grouped.select("file_name", "feed_rows", "loaded_rows", "rejected_rows", "malformed_rows",
                          F.coalesce(money("__revenue"), F.lit(0.0)).alias("revenue"))


REPEAT_KEYS = ["order_id", "order_date", "product_id", "quantity_ordered", "customer_id"]


def repeated_feed_lines(order_feed: DataFrame) -> DataFrame:
    """Feed lines delivered more than once (all five fields equal, nulls equal), without removing them."""
    grouped = order_feed.groupBy(*REPEAT_KEYS).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    return grouped.where(F.col("copies") >= 2)


def late_feed_lines(order_feed: DataFrame, lag_days: int = 1) -> DataFrame:
    """Per feed file, lines that arrived more than ``lag_days`` after their order time.

    Both times are read on the same local clock; rows whose order time does
    not parse are left out.
    """
    timed = with_order_time(order_feed.select("file_name", "received_at", "order_date"),
                            "order_date", "order_time")
    late = timed.where(F.col("received_at") > F.col("order_time") + F.make_dt_interval(F.lit(lag_days)))
    delay = (F.col("received_at") - F.col("order_time")).cast("interval minute")
    return late.groupBy("file_name").agg(F.count(F.lit(1)).alias("late_rows"),
                                         F.max(delay).cast("bigint").alias("max_delay_minutes"))


def order_time_catalogue(order_feed: DataFrame) -> DataFrame:
    """Every distinct order-time text in the feed, with the time it reads as (or null) and its row count."""
    grouped = (order_feed.where(F.col("order_date").isNotNull())
               .groupBy(F.col("order_date").alias("order_date_text"))
               .agg(F.count(F.lit(1)).alias("rows")))
    return grouped.select("order_date_text", parse_order_date("order_date_text").alias("order_time"),
                          "rows")
