"""Dimension lookups with a checked broadcast.

A dimension side is broadcast only after its size has been measured: one
aggregate over the (already narrow) dimension computes an upper bound of its
in-memory bytes. Above the limit the join is forced to be a sort-merge join
(estimates from compressed files must not turn it into a broadcast), where
adaptive execution splits partitions of hot fact keys (one product can sit on
a large share of all lines) instead of sending them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest measured dimension, in bytes, that is broadcast to every executor.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FIXED_WIDTH = 16
_ROW_OVERHEAD = 24


def _row_bytes(df: DataFrame):
    widths = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(8))
        else:
            widths.append(F.lit(_FIXED_WIDTH))
    row = F.lit(_ROW_OVERHEAD)
    for w in widths:
        row = row + w
    return F.coalesce(F.sum(row.cast("long")), F.lit(0))


def measured_bytes(df: DataFrame) -> int:
    """An upper bound of the bytes ``df`` takes when broadcast, computed on the cluster."""
    total = df.agg(_row_bytes(df).alias("b")).first()
    return int(total["b"]) if total is not None else 0


def measured_bytes_of(frames: dict[str, DataFrame]) -> dict[str, int]:
    """:func:`measured_bytes` of several DataFrames, computed in one job."""
    parts = [df.agg(_row_bytes(df).alias("b")).select(F.lit(name).alias("name"), "b")
             for name, df in frames.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["name"]: int(r["b"]) for r in union.collect()}


def fits_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> bool:
    """Whether ``df`` is proven small enough to broadcast."""
    return measured_bytes(df) <= limit


def lookup_join(facts: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner",
                broadcast: bool | None = None,
                limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Join ``facts`` to a dimension on key columns.

    ``broadcast`` may be decided by the caller (for a dimension already
    measured); when it is None the dimension is measured here.
    """
    if broadcast is None:
        broadcast = fits_broadcast(dim, limit)
    side = F.broadcast(dim) if broadcast else dim.hint("merge")
    return facts.join(side, on=on, how=how)
