"""Readers for the raw input tables of the warehouse.

The four inputs arrive as Parquet tables in one folder: ``product_file``,
``customer_file`` (lines of the dimension CSV files with their line numbers),
``order_feed`` (landed transaction lines) and ``feed_text`` (raw lines of
uploaded feed CSV files). Each reader selects only the columns a job needs,
so the Parquet scan reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, optionally pruned to ``columns``."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def balanced(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's task slots when its files give too few splits.

    A feed delivered as one large row group scans in one task, and every
    row-wise step after it (text parsing, typing) would run on one core. Only
    then is the scan redistributed round-robin; a scan that already has at
    least half as many splits as task slots is returned unchanged, so a large
    feed pays no extra shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= slots:
        return df.repartition(slots)
    return df


def product_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the product file."""
    return read_table(spark, tables_dir, "product_file", schemas.PRODUCT_FILE_COLUMNS)


def customer_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the customer file."""
    return read_table(spark, tables_dir, "customer_file", schemas.CUSTOMER_FILE_COLUMNS)


def order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transaction lines, one row per delivered line."""
    return balanced(read_table(spark, tables_dir, "order_feed", schemas.ORDER_FEED_COLUMNS))


def feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of uploaded feed files."""
    return balanced(read_table(spark, tables_dir, "feed_text", schemas.FEED_TEXT_COLUMNS))
