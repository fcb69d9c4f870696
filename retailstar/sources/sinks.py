"""Warehouse sinks: the partitioned sales fact, its CSV copy, and published views."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar import schemas
from retailstar.functions.columns import format_order_date


#: Partition columns of the fact table; the delivery comes first, so that it can be replaced as a whole.
FACT_PARTITIONS = ["delivery", "order_year"]


#: How the fact, staged feeds and copies of them are stored: a fifth smaller than with Spark's default.
PARQUET_OPTIONS = {"compression": "zstd"}


#: Partitions that one task writes side by side; a task that meets more sorts its remaining rows.
OPEN_PARTITIONS = 16


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks write a few partitions at once, instead of first sorting (and spilling) all of their rows by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_order_year(fact: DataFrame) -> DataFrame:
    """The fact's columns plus ``order_year``, its partition column."""
    return fact.select(*schemas.FACT_COLUMNS,
                       F.year("order_date").cast("int").alias("order_year"))


def append_fact(fact: DataFrame, table: str) -> None:
    """Append enriched rows to the warehouse fact table, partitioned by order year and delivery.

    Nothing is deduplicated: every call is a delivery of its own, so loading the
    same rows again stores them again.
    """
    with side_by_side(fact.sparkSession):
        (_delivered(fact, f"append-{uuid.uuid4().hex}").write.mode("append").format("parquet")
         .partitionBy(*FACT_PARTITIONS).saveAsTable(table))


def deliver_fact(fact: DataFrame, table: str, delivery: str) -> None:
    """Store a named delivery in the warehouse fact table; storing it again leaves one copy.

    Only the partitions of this delivery are replaced, so other deliveries stay as they are.
    """
    with side_by_side(fact.sparkSession):
        fact.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (delivery = '{delivery}', order_year) "
                              "SELECT * FROM {rows}", rows=with_order_year(fact))


def _delivered(fact: DataFrame, delivery: str) -> DataFrame:
    return with_order_year(fact).withColumn("delivery", F.lit(delivery))


def append_fact_files(fact: DataFrame, path: str) -> None:
    """Append enriched rows to a fact folder (no catalog), partitioned by order year."""
    with side_by_side(fact.sparkSession):
        with_order_year(fact).write.mode("append").options(**PARQUET_OPTIONS).partitionBy("order_year").parquet(path)


def csv_export_frame(fact: DataFrame) -> DataFrame:
    """The fact as text columns under upper-case names, as the CSV copy holds them.

    Money has exactly two decimals and the order time is ``yyyy-MM-dd HH:mm:ss``.
    """
    cols = []
    for name in schemas.FACT_COLUMNS:
        c = F.col(name)
        if name == "order_date":
            text = format_order_date(c)
        elif name in ("price", "total_sales"):
            text = c.cast("decimal(38,2)").cast("string")
        else:
            text = c.cast("string")
        cols.append(text.alias(name.upper()))
    return fact.select(*cols)


#: CSV writer options: quote only when needed, keep blanks around text, write
#: null as an empty field; an empty string is written as a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}

#: Options for the CSV copies that loads keep. As plain text the copy would be most of what a
#: load writes; CSV readers unpack it by themselves.
CSV_COPY_OPTIONS = CSV_OPTIONS | {"compression": "gzip"}

#: Reader options for the CSV copy. An unquoted empty field is null and a
#: quoted empty field is an empty string: the reader maps unquoted empty fields
#: to the null marker, a character that the writer never produces alone.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def export_fact_csv(fact: DataFrame, path: str, options: dict[str, str] = CSV_OPTIONS) -> None:
    """Write this run's fact rows as a CSV folder under an upper-case 14-column header.

    The folder is the export's own output: an earlier export there is replaced.
    Text is quoted where needed, so commas, quotes and blanks read back unchanged.
    The files are plain text, unless ``options`` (:data:`CSV_COPY_OPTIONS`) pack them.
    """
    csv_export_frame(fact).write.mode("overwrite").options(**options).csv(path)


def read_fact_csv(spark, path: str) -> DataFrame:
    """Read a CSV copy back with every field as text."""
    schema = T.StructType([T.StructField(c.upper(), T.StringType()) for c in schemas.FACT_COLUMNS])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def publish_view(report: DataFrame, name: str) -> DataFrame:
    """Publish a report as a named temporary view, replacing any earlier one, and read it back."""
    report.createOrReplaceTempView(name)
    return report.sparkSession.table(name)
