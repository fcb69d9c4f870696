"""Products bought together.

Lines are first counted per (order, product), so the self-join pairs
distinct products of an order rather than raw lines; the number of line
pairs of two products is then the product of their line counts. Orders are
not capped: an order with n distinct products yields all n(n-1)/2 pairs,
which is the requested output, not a by-product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.analytics import spread


def _by_order(fact: DataFrame) -> DataFrame:
    """Order and product of every line, shuffled once by order for all that follows."""
    return spread(fact.select("order_id", "product_id"), "order_id")


def order_product_lines(fact: DataFrame) -> DataFrame:
    """Lines per (order, product)."""
    return _by_order(fact).groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))


def _pair_up(per_product: DataFrame) -> DataFrame:
    a = per_product.select("order_id", F.col("product_id").alias("product1_id"), F.col("lines").alias("w1"))
    b = per_product.select("order_id", F.col("product_id").alias("product2_id"), F.col("lines").alias("w2"))
    return a.join(b, "order_id", "inner").where(F.col("product1_id") < F.col("product2_id"))


def order_product_pairs(fact: DataFrame) -> DataFrame:
    """Every pair of products within an order, with the number of line pairs.

    One row per (order_id, product1_id, product2_id) with product1_id <
    product2_id; ``frequency`` is lines of product1 times lines of product2.
    """
    pairs = _pair_up(order_product_lines(fact))
    return pairs.select("order_id", "product1_id", "product2_id",
                        (F.col("w1") * F.col("w2")).cast("bigint").alias("frequency"))


def cross_order_pairs(fact: DataFrame) -> DataFrame:
    """Per product pair, the number of distinct orders containing both products.

    An order's products are brought together once and paired within their row, so a task
    does not hold them twice beside the counts of pairs.
    """
    orders = (_by_order(fact).where("order_id IS NOT NULL AND product_id IS NOT NULL").groupBy("order_id")
              .agg(F.array_sort(F.collect_set("product_id")).alias("products")).where(F.size("products") > 1))
    firsts = orders.select("products", F.posexplode("products").alias("at", "product1_id"))
    pairs = firsts.select("product1_id", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product2_id"))
    return pairs.groupBy("product1_id", "product2_id").agg(F.count(F.lit(1)).alias("order_count"))
