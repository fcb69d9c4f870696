"""Dimension loads and derivations.

Keyed loads keep the first line per key, as a primary key with ``IGNORE``
does. "First" is the smallest ``line_no`` of the file. The choice is made by
the aggregate ``min_by``, which combines map-side: a key repeated on a
large share of the lines is reduced within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.functions.columns import clean_price, price_or_zero
from retailstar.operators.joins import lookup_join


def keep_first_per_key(df: DataFrame, keys: list[str], order: str,
                       keep_order: bool = False) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value.

    ``order`` is dropped from the result unless ``keep_order`` is set.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    payload = F.struct(*[F.col(c) for c in rest] + [F.col(order).alias("__order")])
    first = df.groupBy(*keys).agg(F.min_by(payload, F.col(order)).alias("__first"))
    cols = [F.col(k) for k in keys] + [F.col(f"__first.{c}").alias(c) for c in rest]
    if keep_order:
        cols.append(F.col("__first.__order").alias(order))
    return first.select(*cols)


def load_customers(customer_file: DataFrame) -> DataFrame:
    """The customer dimension: the first line per ``customer_id``, values exactly as written."""
    first = keep_first_per_key(customer_file.select(*schemas.CUSTOMER_FILE_COLUMNS),
                               ["customer_id"], "line_no")
    return first.select(*schemas.CUSTOMER_COLUMNS)


def load_products(product_file: DataFrame) -> DataFrame:
    """The product dimension: first line per ``product_id``, price read as ``decimal(10,2)``.

    Unreadable price text is stored as 0.00, as the source warehouse does;
    :func:`unreadable_price_lines` lists those lines.
    """
    first = keep_first_per_key(product_file.select(*schemas.PRODUCT_FILE_COLUMNS),
                               ["product_id"], "line_no")
    return first.select(
        "product_id", "product_name", price_or_zero("product_price").alias("product_price"),
        "supplier_id", "supplier_name", "store_id", "store_name")


def price_lines(product_file: DataFrame) -> DataFrame:
    """Every product line with its price text read as a number, or null when unreadable."""
    return product_file.select("line_no", "product_id", "product_price",
                               clean_price("product_price").alias("price"))


def unreadable_price_lines(product_file: DataFrame) -> DataFrame:
    """Product lines whose price text cannot be read (the load stores 0.00 for them)."""
    return price_lines(product_file).where(F.col("price").isNull())


def _name_conflicts(products: DataFrame, key: str, name: str) -> DataFrame:
    """Keys with two or more distinct non-null names, with the sorted names.

    The names of one key are gathered only after ``(key, name)`` pairs have
    been made distinct, so a key's list holds its distinct names and nothing
    that grows with the number of products.
    """
    pairs = products.select(key, name).where(F.col(name).isNotNull()).distinct()
    return (pairs.groupBy(key)
            .agg(F.count(F.lit(1)).alias("name_count"),
                 F.array_sort(F.collect_list(name)).alias("names"))
            .where(F.col("name_count") >= 2))


def store_name_conflicts(products: DataFrame) -> DataFrame:
    """Store ids that the product dimension gives more than one store name."""
    return _name_conflicts(products, "store_id", "store_name").select("store_id", "name_count", "names")


def derive_stores(products: DataFrame) -> DataFrame:
    """The store dimension: distinct (store_id, store_name) pairs of the products.

    Names compare byte for byte. A store id under two names makes the job
    fail when the result is computed, since no single store row would be right.
    """
    pairs = products.select("store_id", "store_name").distinct()
    checked = pairs.withColumn(
        "__names", F.count(F.lit(1)).over(Window.partitionBy("store_id")))
    return checked.select(
        "store_id",
        F.when(F.col("__names") > 1,
               F.raise_error(F.concat(F.lit("store id has two or more names: "),
                                      F.col("store_id").cast("string"))))
        .otherwise(F.col("store_name")).alias("store_name"))


def derive_suppliers(products: DataFrame) -> DataFrame:
    """The supplier dimension: one name per supplier id, from its lowest product id."""
    return (products.groupBy("supplier_id")
            .agg(F.min_by("supplier_name", "product_id").alias("supplier_name")))


def supplier_name_conflicts(products: DataFrame) -> DataFrame:
    """Supplier ids with two or more names, and the name the supplier dimension keeps."""
    conflicts = _name_conflicts(products, "supplier_id", "supplier_name")
    kept = derive_suppliers(products).withColumnRenamed("supplier_name", "kept_name")
    return (lookup_join(conflicts, kept, "supplier_id", "inner")
            .select("supplier_id", "name_count", "names", "kept_name"))


def dropped_lines(lines: DataFrame, key: str, source: str) -> DataFrame:
    """Lines whose key already occurred on an earlier line: the lines a keyed load ignores.

    The kept line per key is found by an aggregate and joined back, so a hot
    key is combined map-side instead of being sorted within one window task.
    """
    kept = lines.groupBy(key).agg(F.min("line_no").alias("kept_line_no"))
    joined = lookup_join(lines.select(key, "line_no"), kept, key, "inner")
    return (joined.where(F.col("line_no") > F.col("kept_line_no"))
            .select(F.lit(source).alias("source"), "line_no",
                    F.col(key).alias("key_id"), "kept_line_no"))


def dropped_dimension_lines(customer_file: DataFrame, product_file: DataFrame) -> DataFrame:
    """Customer and product file lines that the keyed loads ignore."""
    return (dropped_lines(customer_file, "customer_id", "customer_file")
            .unionByName(dropped_lines(product_file, "product_id", "product_file")))


def merge_delivery(existing: DataFrame, delivery_lines: DataFrame, key: str,
                   load) -> DataFrame:
    """Merge a later file delivery into an existing dimension.

    New keys are added once, from their first line in the delivery (read by
    ``load``); keys already in the dimension keep their row. Merging the same
    delivery again adds nothing.
    """
    fresh = load(delivery_lines)
    added = fresh.join(existing.select(key), on=key, how="left_anti")
    return existing.unionByName(added)
