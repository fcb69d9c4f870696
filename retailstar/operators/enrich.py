"""Typing, validation and enrichment of the transaction feed.

A feed row ends in exactly one of three outcomes: it is *loaded* into the
sales fact, *rejected* because its product or customer is unknown, or
*malformed* because a field cannot be read. :func:`classify_feed` computes
all three in one pass (two dimension lookups), and the other functions are
filters of it, so a load job that writes every outcome can persist it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.functions.columns import parse_int_text, with_order_time
from retailstar.operators.joins import lookup_join

LOADED = "loaded"
REJECTED = "rejected"
MALFORMED = "malformed"


def type_transactions(order_feed: DataFrame, keep_text: bool = False,
                      on_error: str = "flag") -> DataFrame:
    """Type the landed feed: parse the order time and flag rows that cannot be loaded.

    A row is malformed when its order time does not parse or any of order
    id, product id, quantity or customer id is null. Zero and negative
    quantities are valid (returns). With ``keep_text`` the original order-time
    text is kept as ``order_date_text``, so a quarantine can store it.
    ``on_error="fail"`` makes the job fail on the first malformed row instead
    of flagging it.
    """
    if on_error not in ("flag", "fail"):
        raise ValueError("on_error must be 'flag' or 'fail'")
    timed = with_order_time(order_feed.select(*schemas.ORDER_FEED_COLUMNS), "order_date",
                            "__order_time", keep_text="order_date_text" if keep_text else None)
    extra = ["order_date_text"] if keep_text else []
    typed = timed.select(
        "order_id", F.col("__order_time").alias("order_date"), "product_id",
        "quantity_ordered", "customer_id", "file_name", "received_at", *extra)
    malformed = (F.col("order_date").isNull() | F.col("order_id").isNull()
                 | F.col("product_id").isNull() | F.col("quantity_ordered").isNull()
                 | F.col("customer_id").isNull())
    if on_error == "fail":
        malformed = F.when(malformed, F.raise_error(F.concat(
            F.lit("malformed feed row in "), F.coalesce(F.col("file_name"), F.lit("?")))))\
            .otherwise(F.lit(False))
    return typed.withColumn("malformed", malformed)


def project_fact(joined: DataFrame) -> DataFrame:
    """The 14 fact columns; ``total_sales`` is ``abs(price) * quantity``, exact in decimals."""
    return joined.select(
        "customer_id", "customer_name", "gender", "product_id", "product_name",
        F.col("product_price").alias("price"), "supplier_id", "supplier_name",
        "store_id", "store_name", "order_id", "order_date", "quantity_ordered",
        (F.abs(F.col("product_price")) * F.col("quantity_ordered")).alias("total_sales"))


def classify_feed(typed: DataFrame, products: DataFrame, customers: DataFrame,
                  products_broadcast: bool | None = None,
                  customers_broadcast: bool | None = None) -> DataFrame:
    """Every typed feed row with its outcome and, when loaded, its dimension attributes.

    Columns: the typed feed columns, ``missing_product``, ``missing_customer``,
    ``outcome`` and the product and customer attributes (null unless found).
    Malformed rows are not looked up, since their keys may be null. Only they keep the
    original order-time text. Customers are looked up first: when they are too many to
    broadcast, the feed rows are shuffled without the wide product attributes.
    """
    if "order_date_text" in typed.columns:
        typed = typed.withColumn("order_date_text", F.when(F.col("malformed"), F.col("order_date_text")))
    prod = products.withColumn("__product_found", F.lit(True))
    cust = customers.withColumn("__customer_found", F.lit(True))
    joined = lookup_join(typed, cust, "customer_id", "left", customers_broadcast)
    joined = lookup_join(joined, prod, "product_id", "left", products_broadcast)
    missing_product = F.col("__product_found").isNull()
    missing_customer = F.col("__customer_found").isNull()
    outcome = (F.when(F.col("malformed"), F.lit(MALFORMED))
               .when(missing_product | missing_customer, F.lit(REJECTED))
               .otherwise(F.lit(LOADED)))
    return (joined
            .withColumn("missing_product", F.when(~F.col("malformed"), missing_product))
            .withColumn("missing_customer", F.when(~F.col("malformed"), missing_customer))
            .withColumn("outcome", outcome)
            .drop("__product_found", "__customer_found"))


def loaded_rows(classified: DataFrame) -> DataFrame:
    """The sales fact rows of a classified feed."""
    return project_fact(classified.where(F.col("outcome") == LOADED))


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Malformed rows of a classified feed with their original values.

    The feed must have been typed with ``keep_text`` so the original order
    time is available.
    """
    return (classified.where(F.col("outcome") == MALFORMED)
            .select("order_id", F.col("order_date_text").alias("order_date"), "product_id",
                    "quantity_ordered", "customer_id", "file_name", "received_at"))


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Well-formed rows whose product or customer is unknown, with flags saying which."""
    return (classified.where(F.col("outcome") == REJECTED)
            .select(*schemas.REJECT_COLUMNS))


def enrich_transactions(typed: DataFrame, products: DataFrame, customers: DataFrame,
                        products_broadcast: bool | None = None,
                        customers_broadcast: bool | None = None) -> DataFrame:
    """Join well-formed typed rows to products and customers and price them into the sales fact.

    Inner joins: one fact row per row whose product and customer both exist;
    every delivered copy of a repeated line gives its own row.
    """
    good = typed.where(~F.col("malformed"))
    joined = lookup_join(good, customers, "customer_id", "inner", customers_broadcast)
    joined = lookup_join(joined, products, "product_id", "inner", products_broadcast)
    return project_fact(joined)


def rejected_transactions(typed: DataFrame, products: DataFrame, customers: DataFrame,
                          products_broadcast: bool | None = None,
                          customers_broadcast: bool | None = None) -> DataFrame:
    """Well-formed typed rows whose product or customer is unknown."""
    good = typed.where(~F.col("malformed"))
    return rejected_rows(classify_feed(good, products.select("product_id"),
                                       customers.select("customer_id"),
                                       products_broadcast, customers_broadcast))


def malformed_rows(order_feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be typed, with their original values."""
    typed = type_transactions(order_feed, keep_text=True).where(F.col("malformed"))
    return typed.select("order_id", F.col("order_date_text").alias("order_date"), "product_id",
                        "quantity_ordered", "customer_id", "file_name", "received_at")


# ---------------------------------------------------------------- uploaded feed text

#: Fields of an uploaded feed line, in file order, with the type each must read as.
UPLOADED_FIELDS = [("order_id", "bigint"), ("order_date", None), ("product_id", "bigint"),
                   ("quantity_ordered", "int"), ("customer_id", "bigint")]


def type_uploaded_lines(split_lines: DataFrame) -> DataFrame:
    """Type split feed text fields; add ``reason``, the first field that cannot be read.

    Ids are optional minus sign and digits within blanks and must fit 64 bits;
    the quantity must fit 32 bits; the order time follows the feed's rule.
    A missing field fails like an unreadable one. ``reason`` is null for
    lines that type cleanly.
    """
    typed = []
    for name, kind in UPLOADED_FIELDS:
        if kind is None:
            typed.append(F.col("__order_time").alias(name))
        else:
            typed.append(parse_int_text(name, kind).alias(name))
    carried = [c for c in ("line_no", "line") if c in split_lines.columns]
    timed = with_order_time(split_lines, "order_date", "__order_time")
    out = timed.select("file_name", *carried, *typed)
    reason = None
    for name, _ in reversed(UPLOADED_FIELDS):
        reason = F.when(F.col(name).isNull(), F.lit(name)) if reason is None else \
            F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return out.withColumn("reason", reason)


def uploaded_line_quarantine(typed_lines: DataFrame) -> DataFrame:
    """Uploaded lines that cannot be typed, with the raw line and the first failing field.

    ``typed_lines`` comes from :func:`type_uploaded_lines` over split lines
    that carry their raw ``line``, so no join back to the text is needed.
    """
    return (typed_lines.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def uploaded_as_feed(typed_lines: DataFrame) -> DataFrame:
    """Typed uploaded lines shaped like typed feed rows (``received_at`` unknown)."""
    return typed_lines.select(
        "order_id", "order_date", "product_id", "quantity_ordered", "customer_id",
        "file_name", F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.col("reason").isNotNull().alias("malformed"))
