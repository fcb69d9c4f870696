"""Shuffle a corpus uniformly into shards of exact sizes.

How many rows of each partition go to each shard is drawn first, from the distribution
that a shuffle of the whole corpus would give (a hypergeometric communication matrix).
Every partition then deals its own rows, in random order, by those numbers, and every
shard puts what arrives in random order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.session import new_work_dir

#: Rows that are put in order together; a larger shard is ordered in several parts.
PART_ROWS = 100_000

#: Bits of a row number that count rows within a partition.
ROW_BITS = 33


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows out of ``good + bad`` are good; exact for any number of rows.

    Sums up the probabilities within 40 standard deviations of the mean, relative to each
    other, so the work grows with the square root of ``drawn``.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    mean = drawn * (good / max(1, good + bad))
    reach = 40 * (np.sqrt(mean * (1 - good / max(1, good + bad))) + 1)
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - x) + np.log(drawn - x) - np.log(x + 1) - np.log(bad - drawn + x + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    upto = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(upto, rng.random() * upto[-1], "right"))


def communication_matrix(rows: list[int], sizes: list[int], rng: np.random.Generator) -> np.ndarray:
    """Draw how many rows each partition (of ``rows`` rows) sends to each shard (of ``sizes`` rows)."""
    matrix = np.zeros((len(rows), len(sizes)), np.int64)
    left = list(sizes)
    for sender, count in enumerate(rows):
        others = sum(left)
        for shard, free in enumerate(left):
            others -= free
            matrix[sender, shard] = taken = hypergeometric(rng, free, others, count)
            left[shard] -= taken
            count -= taken
    return matrix


def _dealt(docs: DataFrame, seed: int) -> DataFrame:
    """The stored rows with ``row_number``: the partition in its upper bits, a place in random order in the lower ones.

    Rows are stored because another scan could cut the partitions differently.
    """
    numbered = docs.withColumn("row_number", F.monotonically_increasing_id())
    mixed = (numbered.withColumn("row_draw", F.xxhash64("row_number", F.lit(seed))).sortWithinPartitions("row_draw")
             .withColumn("row_number", F.monotonically_increasing_id()).drop("row_draw"))
    mixed.write.option("compression", "zstd").parquet(path := new_work_dir(docs.sparkSession, "dealt-rows"))
    return docs.sparkSession.read.schema(mixed.schema).parquet(path)


def shard_rows(docs: DataFrame, shards: int, *, seed: int = 7) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard): a uniform shuffle of all rows.

    Shard sizes differ by at most one row. Equal rows are dealt apart like any others. The
    result is partitioned by shard and slot and sorted by slot, so that it can be written
    as it is; no task holds more than a part of a large shard. An empty table gives an
    empty result, and shards beyond the number of rows stay empty. Columns of ``docs``
    named ``shard`` or ``slot`` are replaced. The same partitions and seed give the same
    shuffle.
    """
    spark = docs.sparkSession
    packed = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("doc"))
    rows = _dealt(packed, seed)
    sender = F.shiftright("row_number", ROW_BITS).cast("int")
    counts = dict(rows.groupBy(sender.alias("sender")).count().collect())  # one row for each partition
    total = sum(counts.values())
    sizes = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = communication_matrix([counts[i] for i in sorted(counts)], sizes, np.random.default_rng(seed))
    deals = spark.createDataFrame([(i, ends) for i, ends in zip(sorted(counts), np.cumsum(matrix, axis=1).tolist())],
                                  "sender int, ends array<long>")

    place = F.col("row_number").bitwiseAND((1 << ROW_BITS) - 1)
    parts = max(1, -(-max(sizes) // PART_ROWS))
    draw = F.xxhash64("row_number", F.lit(seed + 1))
    sent = (rows.withColumn("sender", sender).join(F.broadcast(deals), "sender")
            .withColumn("shard", F.size(F.filter("ends", lambda end: end <= place)))
            .withColumn("part", F.pmod(draw, F.lit(parts)).cast("int")).drop("sender", "ends"))
    held = sent.groupBy("shard", "part").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).drop("count")
    order = Window.partitionBy("shard", "part").orderBy(F.xxhash64("row_number", F.lit(seed + 2)), "row_number")
    placed = (sent.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(held), ["shard", "part"])
              .withColumn("slot", F.col("before") + F.col("place")))
    return placed.select(*[F.col("doc")[name].alias(name) for name in docs.columns if name not in ("shard", "slot")],
                         "shard", F.col("slot").cast("long").alias("slot"))
