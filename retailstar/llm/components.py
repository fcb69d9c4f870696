"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the links ``(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    rounds grows with the logarithm of the component size. Each step is a
    minimum per node, combined before the shuffle, and a join whose hot nodes
    adaptive execution can split. Every round is checkpointed to shared storage,
    so a lost executor costs a re-read. Links with a null end and loops are ignored.
    """
    shared_dir(links.sparkSession)
    edges = _down(links.select(F.col("a").alias("u"), F.col("b").alias("v"))).checkpoint()
    seen = None
    while (now := _digest(edges)) != seen:
        seen = now
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _down(pairs: DataFrame) -> DataFrame:
    """Distinct pairs with the larger end first."""
    return (pairs.where("u <> v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _down(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _down(moved.unionByName(least.select("u", F.col("m").alias("v"))))
