"""Products to recommend to each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.joins import lookup_join
from retailstar.operators.pairs import cross_order_pairs
from retailstar.session import shared_dir

#: Orders that must hold two products before one is recommended for the other, and by how
#: many standard deviations they must exceed what chance would give.
MIN_ORDERS, DEVIATIONS = 5, 4

#: Orders added to both counts of a pair, so that a few chance orders do not look like a strong link.
SHRINK = 20


def _ranked(products: DataFrame) -> DataFrame:
    """Number products from 1 by falling ``orders``, ties by id, without bringing them into one task."""
    ordered = products.orderBy(F.desc("orders"), "product_id").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    starts, before = [], 0
    for part, least, count in sorted(map(tuple, ordered.groupBy("part").agg(F.min("at"), F.count("*")).collect())):  # one row per task
        starts.append((part, before - least + 1))
        before += count
    offsets = F.broadcast(products.sparkSession.createDataFrame(starts, "part int, start long"))
    return ordered.join(offsets, "part").select("product_id", "orders", (F.col("at") + F.col("start")).alias("popularity"))


def _score() -> Column:
    """The orders of a product, raised by its link to one that the customer bought."""
    return F.col("orders") * (1 + F.col("boost"))


def linked_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products that share clearly more orders than chance would give: ``product_id``, ``other_id`` and ``boost``.

    ``boost`` says by how much the orders of both exceed the expected number, as a share of it.
    """
    total = lines.select("order_id").distinct().count()
    counts = products.select("product_id", "orders")
    pairs = cross_order_pairs(lines).where(F.col("order_count") >= MIN_ORDERS)
    for side in ("product1", "product2"):
        pairs = lookup_join(pairs, counts.toDF(f"{side}_id", f"{side}_orders"), f"{side}_id")
    expected = F.col("product1_orders") * F.col("product2_orders") / F.lit(float(max(total, 1)))
    surplus = F.col("order_count") - expected
    strong = pairs.where(surplus > DEVIATIONS * F.sqrt(expected)).withColumn("boost", surplus / (expected + SHRINK))
    return strong.select(F.inline(F.array(
        F.struct(F.col("product1_id").alias("product_id"), F.col("product2_id").alias("other_id"), "boost"),
        F.struct(F.col("product2_id").alias("product_id"), F.col("product1_id").alias("other_id"), "boost"))))


def linked_offers(bought: DataFrame, links: DataFrame, products: DataFrame, least: DataFrame) -> DataFrame:
    """Products linked to what each customer bought: ``customer_id``, ``product_id`` and ``boost``.

    Only those with a score of at least the customer's ``least`` are returned, so a customer
    gets few rows however many links the products have.
    """
    orders = products.select(F.col("product_id").alias("other_id"), "orders")
    scored = lookup_join(links, orders, "other_id").select("product_id", "other_id", "boost", _score().alias("score"))
    found = lookup_join(lookup_join(bought, least, "customer_id"), scored.checkpoint(), "product_id")
    return found.where(F.col("score") >= F.col("least")).select("customer_id", F.col("other_id").alias("product_id"), "boost")


def customer_recommendations(fact: DataFrame, cut: dt.date = dt.date(2020, 7, 1), k: int = 10) -> DataFrame:
    """The ``k`` best products for every customer that the customer has not bought yet, with rank 1 for the best.

    A product scores by the number of orders that hold it, raised when it is often ordered
    together with one that the customer bought. Only rows before ``cut`` are learned from,
    and only customers and products that have such rows appear. A customer for whom fewer
    than ``k`` products are left gets all of them.

    A customer with n products is offered the k + n most popular ones, of which at least k
    are new, and the linked ones that score at least as high as the last of these. So the
    work grows with the purchases, not with customers times products or purchases times
    links, and no product that belongs to the best is left out.
    """
    shared_dir(fact.sparkSession)
    lines = fact.where(F.col("order_date") < F.lit(cut)).select("customer_id", "order_id", "product_id").distinct().checkpoint()
    products = _ranked(lines.select("order_id", "product_id").distinct().groupBy("product_id").agg(F.count("*").alias("orders"))).checkpoint()
    bought = lines.select("customer_id", "product_id").distinct()

    depth = F.least(F.count("*") + k, F.lit(products.count()))
    depths = bought.groupBy("customer_id").agg(depth.alias("depth")).checkpoint()
    popular = depths.select("customer_id", F.explode(F.sequence(F.lit(1).cast("long"), "depth")).alias("popularity"))
    popular = lookup_join(popular, products.select("popularity", "product_id"), "popularity").select("customer_id", "product_id", F.lit(0.0).alias("boost"))
    least = lookup_join(depths, products.select(F.col("popularity").alias("depth"), F.col("orders").alias("least")), "depth")
    linked = linked_offers(bought, linked_products(lines, products), products, least.select("customer_id", "least"))

    offers = popular.unionByName(linked).groupBy("customer_id", "product_id").agg(F.max("boost").alias("boost"))
    new = offers.join(bought, ["customer_id", "product_id"], "left_anti")
    scored = lookup_join(new, products, "product_id").withColumn("score", _score())
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "popularity")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("customer_id", "rank", "product_id")
