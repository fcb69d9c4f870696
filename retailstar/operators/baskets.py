"""Rules that say which products are bought together, from frequent product sets of any size."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_DDL = "antecedent_ids array<bigint>, consequent_id bigint, order_count bigint, confidence double, lift double"


def cross_sell_rules(fact: DataFrame, min_orders: int = 10, share: int = 2000) -> DataFrame:
    """One rule per frequent product set and product in it: who buys the others also buys that one.

    A set of two or more products is frequent when at least ``min_orders`` orders, and at
    least one order in ``share``, contain all of it. ``confidence`` is the share of the
    orders with the antecedents that also have the consequent, and ``lift`` that share over
    the consequent's share of all orders.

    An order is its distinct products, however many there are. The sets are mined in
    parallel by groups of products, each from the parts of the orders that concern it, so
    no task sees all orders of a product that very many contain.
    """
    orders = (fact.select("order_id", "product_id").distinct().groupBy("order_id")
              .agg(F.collect_list("product_id").alias("items")))
    total = orders.count()
    least = max(min_orders, -(-total // share))
    if total < least:
        return fact.sparkSession.createDataFrame([], RULE_DDL)
    # Half an order less, so that rounding the share back to a count never asks for one more.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=0.0,
                     numPartitions=int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))).fit(orders)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent_ids"), F.col("consequent")[0].alias("consequent_id"),
        F.round(F.col("support") * total).cast("bigint").alias("order_count"), "confidence", "lift")
