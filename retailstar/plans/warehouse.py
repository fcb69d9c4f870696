"""Warehouse build and load jobs.

Tables are external Parquet tables whose files live under a warehouse
folder given by the caller, one generation folder per build. A reset
unregisters the old tables and builds a new generation; no job deletes
files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.operators import dimensions, enrich
from retailstar.plans.star import Star
from retailstar.sources import sinks

WAREHOUSE_TABLES = ["customers", "products", "stores", "suppliers", "sales_fact"]


def _generation(location: str) -> str:
    return f"{location.rstrip('/')}/gen-{uuid.uuid4().hex[:12]}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Register the warehouse database; its catalog folder lies under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}/_catalog'")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Whether ``database.table`` is registered."""
    return spark.catalog.tableExists(f"{database}.{table}")


def unregister_tables(spark: SparkSession, database: str) -> None:
    """Drop the warehouse tables from the catalog; their files stay (the tables are external)."""
    for table in WAREHOUSE_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")


def create_fact_table(spark: SparkSession, database: str, path: str) -> None:
    """Create the empty sales fact, partitioned by order year and the delivery that brought the rows."""
    spark.sql(f"CREATE TABLE `{database}`.`sales_fact` ({schemas.STORED_FACT_DDL}, delivery string) "
              f"USING parquet OPTIONS ({', '.join(f'{name} = {value!r}' for name, value in sinks.PARQUET_OPTIONS.items())}) "
              f"PARTITIONED BY ({', '.join(sinks.FACT_PARTITIONS)}) LOCATION '{path}'")


def save_table(df: DataFrame, database: str, table: str, path: str) -> None:
    """Write a new external table."""
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(
        f"{database}.{table}")


def build_warehouse(spark: SparkSession, customer_file: DataFrame, product_file: DataFrame,
                    database: str, location: str, reset: bool = False) -> DataFrame:
    """Create the warehouse: load customers and products, derive stores and suppliers, create the fact.

    With ``reset`` an existing warehouse is unregistered first and rebuilt
    in a new generation folder; without it an existing warehouse is an
    error. A store id with two names fails the job before any table is
    written. Returns one row per table with its row count.
    """
    create_database(spark, database, location)
    if any(table_exists(spark, database, t) for t in WAREHOUSE_TABLES):
        if not reset:
            raise RuntimeError(f"warehouse {database} exists; pass reset=True to rebuild it")
        unregister_tables(spark, database)
    gen = _generation(location)
    products = dimensions.load_products(product_file)
    save_table(dimensions.derive_stores(products), database, "stores", f"{gen}/stores")
    save_table(products, database, "products", f"{gen}/products")
    stored_products = spark.table(f"{database}.products")
    save_table(dimensions.derive_suppliers(stored_products), database, "suppliers", f"{gen}/suppliers")
    save_table(dimensions.load_customers(customer_file), database, "customers", f"{gen}/customers")
    create_fact_table(spark, database, f"{gen}/sales_fact")
    return table_counts(spark, database)


def create_quarterly_view(spark: SparkSession, database: str) -> str:
    """Create the lasting view ``store_quarterly_sales`` over the warehouse tables; returns its name.

    The view is stored in the catalog, so later sessions find it, and it reads the fact
    anew each time, so it follows every later load.
    """
    view = f"`{database}`.`store_quarterly_sales`"
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT s.store_name, CAST(year(f.order_date) AS INT) AS year, CAST(quarter(f.order_date) AS INT) AS quarter,
               CAST(sum(f.total_sales) AS DOUBLE) AS quarterly_sales
        FROM `{database}`.sales_fact f JOIN `{database}`.stores s ON f.store_id = s.store_id
        GROUP BY s.store_name, year(f.order_date), quarter(f.order_date)""")
    return view


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """Row count of every warehouse table."""
    frames = [spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in WAREHOUSE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass
class LoadOutputs:
    """Where a load job writes: the fact table, the three side outputs and its staging folder.

    The staging folder must not exist yet; it lies in shared storage and
    holds this run's classified feed.
    """

    fact_table: str
    reject_path: str
    quarantine_path: str
    csv_path: str
    staging_path: str


def stage_classified(classified: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a classified feed once, partitioned by outcome, and read it back.

    Every output of a load then reads this table instead of recomputing the
    typing and lookups; it also cuts the lineage, so a lost executor costs a
    re-read of the staged files rather than a rerun of the whole plan.
    """
    with sinks.side_by_side(classified.sparkSession):
        classified.write.mode(mode).options(**sinks.PARQUET_OPTIONS).partitionBy("outcome").parquet(path)
    return classified.sparkSession.read.schema(classified.schema).parquet(path)


@dataclass
class LoadCounts:
    """Rows loaded, rejected for unknown keys and quarantined as malformed."""

    rows_loaded: int
    rows_rejected: int
    rows_malformed: int


def load_sales_fact(order_feed: DataFrame, star: Star, outputs: LoadOutputs,
                    store: Callable[[DataFrame], None] | None = None) -> LoadCounts:
    """The load job: type and validate every feed row, enrich, append and divert.

    Matched rows are appended to the fact table (partitioned by order
    year), rows with unknown keys go to the reject output, malformed rows go
    with their original values to the quarantine, and this run's fact rows
    replace the CSV copy, which is packed with gzip. The classified feed is staged once (see
    :func:`stage_classified`) and read by all four writes. Nothing is
    deduplicated, so a rerun appends again. With ``store`` the fact rows go there,
    for instance into a database, and not to the fact table.
    """
    typed = enrich.type_transactions(order_feed, keep_text=True)
    classified = enrich.classify_feed(typed, star.products, star.customers,
                                      star.small("products"), star.small("customers"))
    staged = stage_classified(classified, outputs.staging_path)
    enrich.quarantined_rows(staged).write.mode("append").parquet(outputs.quarantine_path)
    enrich.rejected_rows(staged).write.mode("append").parquet(outputs.reject_path)
    fact = enrich.loaded_rows(staged)
    if store:
        store(fact)
    else:
        sinks.append_fact(fact, outputs.fact_table)
    sinks.export_fact_csv(fact, outputs.csv_path, sinks.CSV_COPY_OPTIONS)
    counts = outcome_counts(staged).first()
    return LoadCounts(int(counts["rows_loaded"]), int(counts["rows_rejected"]),
                      int(counts["rows_malformed"]))


def outcome_counts(classified: DataFrame, *keys: str) -> DataFrame:
    """The number of loaded, rejected and malformed rows of a classified feed, in all or by ``keys``."""
    def count_of(outcome: str):
        return F.count(F.when(F.col("outcome") == outcome, F.lit(1))).alias(f"rows_{outcome}")
    return classified.groupBy(*keys).agg(count_of(enrich.LOADED), count_of(enrich.REJECTED),
                                          count_of(enrich.MALFORMED))


def replace_table(spark: SparkSession, df: DataFrame, database: str, table: str,
                  location: str) -> None:
    """Write ``df`` to a new generation folder and point the table at it; old files stay."""
    path = f"{_generation(location)}/{table}"
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"ALTER TABLE `{database}`.`{table}` SET LOCATION '{path}'")
    spark.catalog.refreshTable(f"{database}.{table}")


def merge_into_dimension(spark: SparkSession, database: str, table: str, delivery_lines: DataFrame,
                         key: str, load) -> DataFrame:
    """Merge a later file delivery into a dimension table in place; returns the table read back.

    Only keys the table lacks are appended, each from its first line in the
    delivery (read by ``load``); existing rows are never rewritten, so a
    second merge of the same delivery appends nothing.
    """
    name = f"{database}.{table}"
    existing = spark.table(name)
    added = load(delivery_lines).join(existing.select(key), key, "left_anti")
    added.select(*existing.columns).write.mode("append").insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def rederive_stores_and_suppliers(spark: SparkSession, database: str, location: str) -> None:
    """Rebuild the store and supplier tables from the current product table."""
    products = spark.table(f"{database}.products")
    stores = dimensions.derive_stores(products)
    replace_table(spark, stores, database, "stores", location)
    replace_table(spark, dimensions.derive_suppliers(products), database, "suppliers", location)
