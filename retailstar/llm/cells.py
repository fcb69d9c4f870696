"""Compare all rows of a key in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_cells(rows: DataFrame, keys: Sequence[str], node: str, block: int) -> DataFrame:
    """Send every row to the cells in which it meets all other rows of its key; add ``cell``, ``own``, ``within``.

    A key with up to ``block`` rows is one cell. The rows of a larger one are dealt into
    parts by a hash of ``node``, and each part, and each two parts together, are a cell.
    ``own`` is the row's part and ``within`` says that the cell has only one.
    """
    large = (rows.groupBy(*keys).count().where(F.col("count") > block)
             .select(*keys, F.ceil(F.col("count") / block).alias("parts")))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (rows.join(large, list(keys), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64(node), F.col("parts"))).withColumn("other", other)
            .withColumn("cell", F.xxhash64(*keys, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("within", F.col("own") == F.col("other")).drop("other", "parts"))


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal keys is cut."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        keys = table.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield table.slice(0, last)
        held = table.slice(last)
    if held is not None and held.num_rows:
        yield held


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Each run of two or more rows with equal keys."""
    for table in whole_runs(batches, key):
        keys = table.column(key).to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], table.num_rows]):
            if end - start > 1:
                yield table.slice(start, end - start)
