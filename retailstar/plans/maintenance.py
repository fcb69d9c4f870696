"""Repairs of a loaded warehouse: merge small files, reload a year, correct products, replay rejects, erase customers.

Every job first writes its new rows beside the stored ones, then a plan that says which
stored rows they replace, and only then changes the warehouse. A job that was stopped
after its plan was written is finished by the next one; before that, nothing has changed.
Run these jobs while no load runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.operators import dimensions, enrich
from retailstar.operators.analytics import filter_year
from retailstar.operators.joins import fits_broadcast, lookup_join
from retailstar.plans import warehouse
from retailstar.plans.star import Star
from retailstar.session import list_dir
from retailstar.sources import sinks

#: Size to which small files are merged.
TARGET_BYTES = 128 * 1024 * 1024

PARTITION_DDL = "delivery string, order_year int"


# ---------------------------------------------------------------- replacing years of the fact


def _partitions(spark: SparkSession, table: str, years: list[int] | None) -> list[tuple[str, int]]:
    """Delivery and year of the fact's partitions, of all years when None."""
    found = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        delivery, year = (part.split("=", 1)[1] for part in row[0].split("/"))
        if years is None or int(year) in years:
            found.append((delivery, int(year)))
    return found


def finish_replacements(spark: SparkSession, table: str, location: str) -> None:
    """Carry out replacements of years that were planned but not finished."""
    for name in list_dir(spark, f"{location}/replaced"):
        folder = f"{location}/replaced/{name}"
        state = list_dir(spark, folder)
        if "plan" not in state or "_SUCCESS" not in list_dir(spark, f"{folder}/plan") or "done" in state:
            continue
        plan = spark.read.schema(f"{PARTITION_DDL}, added boolean").parquet(f"{folder}/plan").collect()
        for row in plan:
            if row.added:
                spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (delivery='{row.delivery}', order_year={row.order_year}) "
                          f"LOCATION '{folder}/rows/order_year={row.order_year}'")
        old = [f"PARTITION (delivery='{row.delivery}', order_year={row.order_year})" for row in plan if not row.added]
        if old:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(old)}")
        spark.createDataFrame([], "id int").write.mode("overwrite").parquet(f"{folder}/done")
        spark.catalog.refreshTable(table)


def replace_years(rows: DataFrame, table: str, replaced: list[tuple[str, int]], location: str) -> None:
    """Put ``rows``, which have ``order_year``, in place of the given partitions of the fact.

    Old files stay where they are, but the table no longer reads them.
    """
    spark, delivery = rows.sparkSession, f"replaced-{uuid.uuid4().hex}"
    folder = f"{location}/replaced/{delivery}"
    with sinks.side_by_side(spark):
        rows.write.options(**sinks.PARQUET_OPTIONS).partitionBy("order_year").parquet(f"{folder}/rows")
    years = [int(name.split("=", 1)[1]) for name in list_dir(spark, f"{folder}/rows") if name.startswith("order_year=")]
    plan = [(delivery, year, True) for year in years] + [(*partition, False) for partition in replaced]
    spark.createDataFrame(plan, f"{PARTITION_DDL}, added boolean").coalesce(1).write.parquet(f"{folder}/plan")
    finish_replacements(spark, table, location)


def compact_fact(spark: SparkSession, table: str, location: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of every year into as few as ``target_bytes`` allows; returns :func:`fact_files`.

    Rows stay as they are. Records of loaded feed files lie outside the fact and are kept.
    """
    finish_replacements(spark, table, location)
    partitions = _partitions(spark, table, None)
    if partitions:
        stored = spark.table(table)
        files = stored.select("order_year", "_metadata.file_path", "_metadata.file_size").distinct()
        sizes = files.groupBy("order_year").agg(F.ceil(F.sum("file_size") / target_bytes).cast("int").alias("files"))
        parts = stored.join(F.broadcast(sizes), "order_year")  # one row for each year
        parts = parts.withColumn("file", F.pmod(F.xxhash64("order_id"), F.col("files")))
        total = sizes.agg(F.sum("files")).first()[0]
        replace_years(parts.repartition(int(total), "order_year", "file").select(*schemas.STORED_FACT_COLUMNS), table, partitions, location)
    return fact_files(spark, table)


def fact_files(spark: SparkSession, table: str) -> DataFrame:
    """Rows, revenue and data files of every year of the fact."""
    by_file = spark.table(table).groupBy("order_year", F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_sales").alias("revenue"))
    return by_file.groupBy("order_year").agg(F.sum("rows").alias("row_count"), F.sum("revenue").cast("double").alias("revenue"),
                                             F.count(F.lit(1)).alias("files"))


def reload_year(order_feed: DataFrame, star: Star, table: str, location: str, year: int) -> None:
    """Enrich the feed rows of one calendar year of order times and put them in place of all stored rows of that year."""
    spark = order_feed.sparkSession
    finish_replacements(spark, table, location)
    typed = filter_year(enrich.type_transactions(order_feed), year)
    rows = enrich.enrich_transactions(typed, star.products, star.customers, star.small("products"), star.small("customers"))
    replace_years(sinks.with_order_year(rows), table, _partitions(spark, table, [year]), location)


def correct_products(product_lines: DataFrame, database: str, location: str) -> None:
    """Put corrected product lines in place of the stored products and restate all past sales of these products.

    The lines are read like a product file: the first line of an id counts, and a null
    replaces the old value too. Lines of products that the warehouse lacks are ignored.
    Sales get the new product, supplier and store values, and the absolute new price times
    their quantity as total. Stores and suppliers are derived again. If a store would get
    two names, the job fails before anything has changed. A job that was stopped is
    completed by running it again with the same lines.
    """
    spark, fact, work = product_lines.sparkSession, f"{database}.sales_fact", f"{location}/corrections/{uuid.uuid4().hex}"
    finish_replacements(spark, fact, location)
    stored = spark.table(f"{database}.products")
    corrected = dimensions.load_products(product_lines).join(stored.select("product_id"), "product_id", "left_semi")
    corrected.write.parquet(f"{work}/corrected")
    corrected = spark.read.schema(corrected.schema).parquet(f"{work}/corrected")
    products = stored.join(corrected, "product_id", "left_anti").select(*stored.columns).unionByName(corrected)
    dimensions.derive_stores(products).write.parquet(f"{work}/checked-stores")  # fails on a store with two names

    new = corrected.select("product_id", F.struct(*[F.col("product_price").alias("price") if name == "product_price" else F.col(name)
                                                    for name in schemas.PRODUCT_COLUMNS if name != "product_id"]).alias("__new"))
    sales = spark.table(fact)
    sold = sales.select("product_id", "order_year").distinct()
    years = [row[0] for row in sold.join(new, "product_id", "left_semi").select("order_year").distinct().collect()]
    if years:
        marked = lookup_join(sales.where(F.col("order_year").isin(years)), new, "product_id", "left", fits_broadcast(corrected))
        found, values = F.col("__new").isNotNull(), {name: F.col(f"__new.{name}") for name in new.schema["__new"].dataType.names}
        values["total_sales"] = (F.abs("__new.price") * F.col("quantity_ordered")).cast("decimal(21,2)")
        restated = marked.select(*[F.when(found, values[name]).otherwise(F.col(name)).alias(name) if name in values else F.col(name)
                                   for name in schemas.STORED_FACT_COLUMNS])
        replace_years(restated, fact, _partitions(spark, fact, years), location)
    warehouse.replace_table(spark, products, database, "products", location)
    warehouse.rederive_stores_and_suppliers(spark, database, location)


# ---------------------------------------------------------------- replaying rejects


def register_rejects(spark: SparkSession, table: str, path: str) -> None:
    """Make a load's reject output a table, so that it can be replaced in one step."""
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def replay_rejects(spark: SparkSession, rejects: str, star: Star, fact_table: str, location: str) -> DataFrame:
    """Try rejected rows again: those whose product and customer are known by now move to the fact.

    Returns every row that was tried, with what is still unknown, whether it was
    ``loaded``, and its ``total_sales`` if so. The rows go to the fact as a delivery named
    after the folder of the rejects. That folder changes only when the rest is put in its
    place, so a replay that was stopped stores its rows once when it runs again.
    """
    folder = spark.sql(f"DESCRIBE FORMATTED {rejects}").where("col_name = 'Location'").first()["data_type"].rstrip("/")
    name, attempt = folder.rsplit("/", 1)[-1], f"{location}/replays/{uuid.uuid4().hex}"
    feed = spark.table(rejects).select(*schemas.TYPED_FEED_COLUMNS).withColumn("malformed", F.lit(False))
    tried = enrich.classify_feed(feed, star.products, star.customers, star.small("products"), star.small("customers"))
    tried.write.options(**sinks.PARQUET_OPTIONS).parquet(f"{attempt}/tried")
    tried = spark.read.schema(tried.schema).parquet(f"{attempt}/tried")
    sinks.deliver_fact(enrich.loaded_rows(tried), fact_table, f"replay-{name}")
    rest = f"{attempt}/rejects-{uuid.uuid4().hex}"
    enrich.rejected_rows(tried).write.parquet(rest)
    spark.sql(f"ALTER TABLE {rejects} SET LOCATION '{rest}'")
    spark.catalog.refreshTable(rejects)
    spark.catalog.refreshTable(fact_table)
    loaded = F.col("outcome") == enrich.LOADED
    return tried.select(*schemas.REJECT_COLUMNS, loaded.alias("loaded"), F.when(
        loaded, F.abs("product_price") * F.col("quantity_ordered")).cast("decimal(21,2)").alias("total_sales"))


# ---------------------------------------------------------------- erasing customers


def _rewrite(frame: DataFrame, work: str, store: Callable[[DataFrame], None]) -> None:
    """Write new rows to a folder of their own, then store them over the old ones.

    The copy holds no erased value. It stays, so that rows survive a stop while they are stored.
    """
    frame.write.options(**sinks.PARQUET_OPTIONS).parquet(work)
    store(frame.sparkSession.read.schema(frame.schema).parquet(work))


def erase_customers(customer_ids: DataFrame, database: str, folders: dict[str, str], csv_path: str, location: str) -> None:
    """Erase customers from the customer table, the fact, its CSV copy and the other outputs of loads.

    The customers leave the ``customers`` table. Everywhere else their ``customer_id``,
    ``customer_name`` and ``gender`` become null, and all other values stay, so sales
    totals do too. ``folders`` gives the Parquet folders of further outputs (rejects,
    quarantine, staged feeds) by name. Files are replaced in place, so none with an erased
    value is left. Running the job again changes nothing.
    """
    spark, work = customer_ids.sparkSession, f"{location}/erasures/{uuid.uuid4().hex}"
    fact, customers = f"{database}.sales_fact", f"{database}.customers"
    listed = customer_ids.select("customer_id").where("customer_id is not null").distinct().withColumn("__listed", F.lit(True))

    def blanked(frame: DataFrame) -> DataFrame:
        marked = lookup_join(frame, listed, "customer_id", "left")
        return marked.select(*[F.when(F.col("__listed").isNull(), F.col(name)).alias(name)
                               if name in schemas.CUSTOMER_COLUMNS else F.col(name) for name in frame.columns])

    stored = spark.table(fact)
    _rewrite(blanked(stored), f"{work}/fact", lambda rows: rows.select(*stored.columns).write.mode("overwrite").insertInto(fact))
    for name, path in folders.items():
        old = spark.read.parquet(path)
        parts = ["outcome"] if "outcome" in old.columns else []
        _rewrite(blanked(old), f"{work}/{name}", lambda rows: rows.write.mode("overwrite").options(**sinks.PARQUET_OPTIONS).partitionBy(*parts).parquet(path))
    spark.catalog.refreshTable(fact)
    _rewrite(_blanked_csv(sinks.read_fact_csv(spark, csv_path), listed), f"{work}/csv",
             lambda rows: rows.write.mode("overwrite").options(**sinks.CSV_COPY_OPTIONS).csv(csv_path))
    remaining = spark.table(customers).join(listed, "customer_id", "left_anti").select(*schemas.CUSTOMER_COLUMNS)
    _rewrite(remaining, f"{work}/customers", lambda rows: rows.write.mode("overwrite").insertInto(customers))
    spark.catalog.refreshTable(customers)


def _blanked_csv(copy: DataFrame, listed: DataFrame) -> DataFrame:
    named = [name.upper() for name in schemas.CUSTOMER_COLUMNS]
    marked = lookup_join(copy, listed.select(F.col("customer_id").cast("string").alias("CUSTOMER_ID"), "__listed"), "CUSTOMER_ID", "left")
    return marked.select(*[F.when(F.col("__listed").isNull(), F.col(name)).alias(name) if name in named else F.col(name)
                           for name in copy.columns])
