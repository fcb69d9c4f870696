"""Aggregation, window and ranking building blocks of the reports.

Money is summed as decimals, so a total never depends on how rows were
partitioned, and each finished sum is turned into a double once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.columns import round_half_even, year_range
from retailstar.operators.joins import lookup_join


def filter_year(fact: DataFrame, year: int, ts: str = "order_date") -> DataFrame:
    """Keep one calendar year.

    Written as a half-open range on the timestamp, which reaches the Parquet
    scan as a pushed filter; a stored fact's ``order_year`` partition column is
    also used, so whole partitions are pruned.
    """
    cond = year_range(ts, year)
    if "order_year" in fact.columns:
        cond = (F.col("order_year") == F.lit(year)) & cond
    return fact.where(cond)


def money(total: Column | str) -> Column:
    """An exact decimal sum turned into a double once."""
    c = F.col(total) if isinstance(total, str) else total
    return c.cast("double")


def revenue_by(df: DataFrame, keys: Sequence[Column | str], measure: str = "total_sales",
               alias: str = "revenue") -> DataFrame:
    """Exact sum of a decimal measure per key columns or expressions (kept as decimal)."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(alias))


def previous_period(value: str, keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    """The value on the preceding row of the same keys, ordered by ``order``; null on the first row."""
    return F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))


def period_change(current: Column, previous: Column, scale: int) -> Column:
    """``(current - previous) / previous * 100`` rounded half to even; null when previous is null or 0."""
    change = F.try_divide(current - previous, previous) * F.lit(100.0)
    return F.when(previous != 0, round_half_even(change, scale))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order; planned as a partial top-k per task, then a merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1 to k.

    The rank filter lets Spark insert a per-task group limit before the
    shuffle, so a large group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def rollup_sum(df: DataFrame, keys: Sequence[str], measure: str, alias: str) -> DataFrame:
    """Sums at every key prefix and a grand total; rolled-up keys are null.

    The leaf grain is summed first, so the rollup's row expansion (one copy
    per level) applies to grouped rows, not to raw fact rows.
    """
    leaf = df.groupBy(*keys).agg(F.sum(measure).alias("__leaf"))
    return leaf.rollup(*keys).agg(F.sum("__leaf").alias(alias))


def conditional_sum(measure: str, cond: Column) -> Column:
    """Sum of ``measure`` over rows meeting ``cond``; 0 when none does."""
    return F.coalesce(F.sum(F.when(cond, F.col(measure))), F.lit(0))


def attach_group_totals(df: DataFrame, keys: Sequence[str], value: str,
                        broadcast: bool | None = None) -> DataFrame:
    """Add ``__group_total`` and ``__group_rows``: the sum and row count of ``value`` per key.

    Computed by an aggregate and joined back rather than by a window: the
    aggregate combines map-side, so one hot key never sorts in a single task.
    """
    totals = df.groupBy(*keys).agg(F.sum(value).alias("__group_total"),
                                   F.count(F.lit(1)).alias("__group_rows"))
    return lookup_join(df, totals, list(keys), "inner", broadcast)


def order_statistics(rows: DataFrame, column: str, parts: int) -> list[str]:
    """The values, as text, that cut the sorted ``column`` into ``parts`` equal parts.

    Cut ``s`` is the smallest value that at least ``s / parts`` of the rows do not exceed,
    exactly. Equal values are counted first, and the distinct ones are sorted in ranges, so
    no task holds them all.
    """
    counts = rows.groupBy(F.col(column).alias("value")).count()
    placed = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = placed.groupBy("part").agg(F.sum("count").alias("size"))  # one row for each range
    every, upto = Window.partitionBy(), Window.orderBy("part")
    before = sizes.select("part", (F.sum("size").over(upto) - F.col("size")).alias("before"), F.sum("size").over(every).alias("total"))
    reached = F.col("before") + F.sum("count").over(Window.partitionBy("part").orderBy("value"))
    running = placed.join(F.broadcast(before), "part").withColumn("reached", reached)
    cuts = [F.min(F.when(parts * F.col("reached") >= s * F.col("total"), F.col("value"))).cast("string") for s in range(1, parts)]
    return list(running.agg(*cuts).first())


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle rows by ``keys`` into as many partitions as the session asks for.

    Adaptive execution would merge partitions up to a size in compressed bytes. Narrow rows
    take many times that memory while they are sorted or aggregated.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def equal_part(rows: DataFrame, column: str, parts: int) -> Column:
    """The part, from 1 to ``parts``, of each row by its rank in ``column``: one more for every full part of rows with smaller values."""
    kind = rows.schema[column].dataType
    return sum((F.coalesce(F.col(column) > F.lit(cut).cast(kind), F.lit(False)).cast("int")
                for cut in order_statistics(rows, column, parts)), F.lit(1))
