"""Streaming loads of the transaction feed.

Every sink of a micro-batch writes into its own ``load=<id>/batch=<id>`` folder
with overwrite, so delivering a batch twice (after a failure between the write
and the commit of the checkpoint) leaves one copy. The load id is kept with the
checkpoint: batch ids start again with a new checkpoint, and its load id keeps
them apart from those of earlier loads. Readers of the sinks drop both columns.
Fact rows can go to the warehouse's fact table instead, one delivery per batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailstar import schemas
from retailstar.operators import dimensions, enrich
from retailstar.operators.joins import fits_broadcast
from retailstar.plans.star import Star
from retailstar.plans.warehouse import outcome_counts, stage_classified
from retailstar.session import list_dir, path_exists
from retailstar.sources import sinks

FEED_TEXT_DDL = "file_name string, line_no bigint, line string"


@dataclass
class StreamSinks:
    """Roots of the per-batch sink folders of a streaming load."""

    fact: str
    rejects: str
    quarantine: str
    csv: str
    progress: str
    staging: str
    ledger: str | None = None
    fact_table: str | None = None


def sink_roots(base: str, ledger: bool = False, fact_table: str | None = None) -> StreamSinks:
    """Conventional sink roots under one folder; with ``fact_table`` fact rows go to that table.

    With ``ledger`` the load also records the feed files (``file_name``) it
    loaded and skips rows of files an earlier batch recorded, so rerunning
    an incremental load even from a new checkpoint loads no file twice; a batch
    that was stopped before its record is finished first. This needs every
    landed file to hold whole feed files.
    """
    b = base.rstrip("/")
    return StreamSinks(fact=f"{b}/fact", rejects=f"{b}/rejects", quarantine=f"{b}/quarantine",
                       csv=f"{b}/csv", progress=f"{b}/progress", staging=f"{b}/staging",
                       ledger=f"{b}/loaded_files" if ledger else None, fact_table=fact_table)


def load_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the load that a checkpoint belongs to; made on first use and stored beside its logs."""
    path = f"{checkpoint.rstrip('/')}/load_id"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(f"load-{uuid.uuid4().hex}",)], "id string").write.mode("overwrite").parquet(path)
    return spark.read.schema("id string").parquet(path).first()["id"]


def snapshot_dimensions(spark: SparkSession, star: Star, path: str) -> Star:
    """Write the product and customer dimensions once and read them back.

    The stream joins this snapshot, and derives stores and suppliers from it, so every
    micro-batch sees the same dimensions however long the stream runs. The snapshot holds the rows that
    were measured, so the broadcast decisions carry over.
    """
    star.products.write.mode("errorifexists").parquet(f"{path}/products")
    star.customers.write.mode("errorifexists").parquet(f"{path}/customers")
    products = spark.read.parquet(f"{path}/products")
    customers = spark.read.parquet(f"{path}/customers")
    snap = Star(customers=customers, products=products, stores=dimensions.derive_stores(products),
                suppliers=dimensions.derive_suppliers(products), fact=None, broadcast_limit=star.broadcast_limit)
    snap._small["products"] = star.small("products")
    snap._small["customers"] = star.small("customers")
    return snap


def read_feed_stream(spark: SparkSession, landing_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files (Parquet, feed columns) as a stream of new files, oldest first."""
    reader = spark.readStream.schema(schemas.ORDER_FEED_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select(*schemas.ORDER_FEED_COLUMNS)


def read_feed_text_stream(spark: SparkSession, landing_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploaded feed lines (Parquet files of ``file_name, line_no, line``) as a stream of new files.

    Each landed file holds whole uploaded files, so the header rule (line 1
    of each uploaded file) holds however files are grouped into batches.
    """
    reader = spark.readStream.schema(FEED_TEXT_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select("file_name", "line_no", "line")


def stream_enrich(feed_stream: DataFrame, star: Star) -> DataFrame:
    """Enrich a feed stream against static dimensions: a stateless stream-static join."""
    typed = enrich.type_transactions(feed_stream)
    return enrich.enrich_transactions(typed, star.products, star.customers,
                                      star.small("products"), star.small("customers"))


def _batch_dir(root: str, load: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/load={load}/batch={batch_id}"


def read_sink(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read every batch folder of a sink root, without the ``load`` and ``batch`` columns."""
    if not list_dir(spark, root):
        return None
    return spark.read.format(fmt).load(root).drop("load", "batch")


def _already_loaded_files(spark: SparkSession, ledger: str, load: str, batch_id: int) -> DataFrame | None:
    if not any(name.startswith("load=") for name in list_dir(spark, ledger)):
        return None
    recorded = spark.read.parquet(ledger)
    return recorded.where((F.col("load") != load) | (F.col("batch") != batch_id)).select("file_name").distinct()


def _record_files(staged: DataFrame, ledger: str, load: str, batch_id: int) -> None:
    staged.select("file_name").distinct().write.mode("overwrite").parquet(_batch_dir(ledger, load, batch_id))


def finish_stopped_batches(spark: SparkSession, roots: StreamSinks) -> None:
    """Write all outputs of batches that were staged but not recorded, and record them.

    Such a batch may have reached some outputs. Storing it again leaves one copy, and its
    files are then known to a load from any checkpoint.
    """
    for load in list_dir(spark, roots.staging):
        for batch in list_dir(spark, f"{roots.staging}/{load}"):
            staged = f"{roots.staging}/{load}/{batch}"
            if path_exists(spark, f"{staged}/_SUCCESS") and not path_exists(spark, f"{roots.ledger}/{load}/{batch}/_SUCCESS"):
                rows, names = spark.read.parquet(staged), (load.split("=", 1)[1], int(batch.split("=", 1)[1]))
                _write_outcomes(rows, roots, *names)
                _record_files(rows, roots.ledger, *names)


def feed_batch_writer(star: Star, roots: StreamSinks, load: str):
    """A ``foreachBatch`` function that types, classifies and writes one batch of landed feed rows.

    ``load`` is the checkpoint's :func:`load_id`.

    Matched rows go to the fact (partitioned by order year) and the CSV
    copy, unknown keys to rejects, malformed rows with their original
    values to the quarantine; the batch's counts go to the progress sink.
    With a ledger, files recorded by an earlier batch are skipped and the
    batch's files are recorded once its other outputs are written. A batch
    that is delivered again after that is complete and changes nothing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if roots.ledger:
            if path_exists(spark, f"{_batch_dir(roots.ledger, load, batch_id)}/_SUCCESS"):
                return
            seen = _already_loaded_files(spark, roots.ledger, load, batch_id)
            if seen is not None:
                batch = batch.join(F.broadcast(seen), "file_name", "left_anti") \
                    if fits_broadcast(seen) else batch.join(seen, "file_name", "left_anti")
        typed = enrich.type_transactions(batch, keep_text=True)
        classified = enrich.classify_feed(typed, star.products, star.customers,
                                          star.small("products"), star.small("customers"))
        staged = stage_classified(classified, _batch_dir(roots.staging, load, batch_id), "overwrite")
        _write_outcomes(staged, roots, load, batch_id)
        if roots.ledger:
            _record_files(staged, roots.ledger, load, batch_id)
    return write_batch


def _write_fact(fact: DataFrame, roots: StreamSinks, load: str, batch_id: int) -> None:
    if roots.fact_table:
        sinks.deliver_fact(fact, roots.fact_table, f"{load}-{batch_id}")
    else:
        (sinks.with_order_year(fact).write.mode("overwrite").options(**sinks.PARQUET_OPTIONS).partitionBy("order_year")
         .parquet(_batch_dir(roots.fact, load, batch_id)))


def _write_outcomes(classified: DataFrame, roots: StreamSinks, load: str, batch_id: int) -> None:
    fact = enrich.loaded_rows(classified)
    _write_fact(fact, roots, load, batch_id)
    sinks.export_fact_csv(fact, _batch_dir(roots.csv, load, batch_id), sinks.CSV_COPY_OPTIONS)
    enrich.rejected_rows(classified).write.mode("overwrite").parquet(_batch_dir(roots.rejects, load, batch_id))
    (enrich.quarantined_rows(classified).write.mode("overwrite")
     .parquet(_batch_dir(roots.quarantine, load, batch_id)))
    (outcome_counts(classified, "file_name").write.mode("overwrite")
     .parquet(_batch_dir(roots.progress, load, batch_id)))


def stream_to_warehouse(feed_stream: DataFrame, star: Star, roots: StreamSinks, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None
                        ) -> StreamingQuery:
    """Start the streaming load: each micro-batch is written to every sink, then committed.

    ``available_now`` processes what has landed and stops (an incremental
    batch load); otherwise it runs with ``processing_time`` triggers.
    """
    if roots.ledger:
        finish_stopped_batches(feed_stream.sparkSession, roots)
    load = load_id(feed_stream.sparkSession, checkpoint)
    writer = feed_stream.writeStream.foreachBatch(feed_batch_writer(star, roots, load)).option(
        "checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def withdraw_files(files: DataFrame, roots: StreamSinks) -> None:
    """Take the listed feed files (``file_name``) back out of everything that a load with a ledger wrote.

    Every batch that holds such a file is written again from its staged rows without them:
    fact, CSV copy, rejects, quarantine and counts, and its record of loaded files last. A
    withdrawal that was stopped is repeated in full by running it again. The files can then be
    loaded anew from another checkpoint. Compaction and reloads take fact rows out of their
    batches, so a fact that they changed is refused.
    """
    spark = files.sparkSession
    finish_stopped_batches(spark, roots)
    if roots.fact_table and any("delivery=replaced-" in row[0] for row in spark.sql(f"SHOW PARTITIONS {roots.fact_table}").collect()):
        raise ValueError(f"{roots.fact_table} was compacted or reloaded, so its rows cannot be traced to feed files")
    loads = [name for name in list_dir(spark, roots.ledger) if name.startswith("load=")]
    if not loads:
        return
    listed = files.select("file_name").distinct()
    recorded = spark.read.parquet(roots.ledger)
    for load, batch in recorded.join(listed, "file_name", "left_semi").select(F.col("load").cast("string"), "batch").distinct().collect():
        kept = spark.read.parquet(_batch_dir(roots.ledger, load, batch)).join(listed, "file_name", "left_anti")
        rows = spark.read.parquet(_batch_dir(roots.staging, load, batch)).join(kept.checkpoint(), "file_name", "left_semi").checkpoint()
        _write_outcomes(rows, roots, load, batch)
        _record_files(rows, roots.ledger, load, batch)


def load_progress(spark: SparkSession, roots: StreamSinks) -> DataFrame:
    """Rows loaded, rejected and malformed, summed over all batches of a streaming load."""
    progress = read_sink(spark, roots.progress)
    if progress is None:
        return spark.createDataFrame([(0, 0, 0)], "rows_loaded bigint, rows_rejected bigint, "
                                                  "rows_malformed bigint")
    return progress.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                          for c in ("rows_loaded", "rows_rejected", "rows_malformed")])


def feed_reconciliation(spark: SparkSession, roots: StreamSinks) -> DataFrame:
    """Per feed file, the rows that a streaming load has loaded, rejected and found malformed so far.

    Each batch stores its own counts by file and replaces them when it is delivered again,
    so restarts and replays count nothing twice. A file that came in several batches has
    one row with its full counts.
    """
    progress = read_sink(spark, roots.progress)
    if progress is None:
        return spark.createDataFrame([], "file_name string, loaded_rows bigint, rejected_rows bigint, malformed_rows bigint")
    return progress.groupBy("file_name").agg(*[F.sum(f"rows_{outcome}").alias(f"{outcome}_rows")
                                               for outcome in ("loaded", "rejected", "malformed")])


def read_stream_fact(spark: SparkSession, roots: StreamSinks) -> DataFrame:
    """The fact rows written by a streaming load, with ``order_year``."""
    if roots.fact_table:
        spark.catalog.refreshTable(roots.fact_table)
        return spark.table(roots.fact_table).select(*schemas.STORED_FACT_COLUMNS)
    fact = read_sink(spark, roots.fact)
    if fact is None:
        return spark.createDataFrame([], schemas.STORED_FACT_DDL)
    return fact.select(*schemas.STORED_FACT_COLUMNS)


# ---------------------------------------------------------------- uploaded text


def upload_batch_writer(star: Star, roots: StreamSinks, load: str):
    """A ``foreachBatch`` function for uploaded feed lines: split, type, classify and write."""
    from retailstar.plans.uploads import classify_uploaded

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = stage_classified(classify_uploaded(batch, star),
                                      _batch_dir(roots.staging, load, batch_id), "overwrite")
        _write_fact(enrich.loaded_rows(classified), roots, load, batch_id)
        (classified.where(F.col("outcome") == enrich.MALFORMED)
         .select("file_name", "line_no", "line", "reason")
         .write.mode("overwrite").parquet(_batch_dir(roots.quarantine, load, batch_id)))
        (classified.where(F.col("outcome") == enrich.REJECTED)
         .select("file_name", "line_no", "order_id", "order_date", "product_id",
                 "quantity_ordered", "customer_id", "missing_product", "missing_customer")
         .write.mode("overwrite").parquet(_batch_dir(roots.rejects, load, batch_id)))
    return write_batch


def stream_uploaded_feed(text_stream: DataFrame, star: Star, roots: StreamSinks, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the streaming load of uploaded feed text files."""
    load = load_id(text_stream.sparkSession, checkpoint)
    writer = text_stream.writeStream.foreachBatch(upload_batch_writer(star, roots, load)).option(
        "checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- continuous report


def store_quarterly_sales_stream(feed_stream: DataFrame, star: Star) -> DataFrame:
    """Store quarterly sales maintained as a streaming aggregation.

    Per-group sums live in the state store and survive restarts through the
    checkpoint. There is no watermark: a late row updates its own old
    quarter at any delay. State holds one row per store and quarter.
    """
    from retailstar.functions.columns import calendar_part
    fact = stream_enrich(feed_stream, star).select("store_id", "order_date", "total_sales")
    stores = star.stores.select("store_id", "store_name")
    named = fact.join(F.broadcast(stores) if star.small("stores") else stores, "store_id", "inner")
    return named.groupBy("store_name", calendar_part("order_date", "year").alias("year"),
                         calendar_part("order_date", "quarter").alias("quarter")).agg(
        F.sum("total_sales").alias("__total"))


def start_store_quarterly_sales(feed_stream: DataFrame, star: Star, output: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Maintain store quarterly sales; each batch writes the full current result to ``batch=<id>``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("store_name", "year", "quarter",
                      F.col("__total").cast("double").alias("quarterly_sales"))
         .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))
    writer = (store_quarterly_sales_stream(feed_stream, star).writeStream.outputMode("complete")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_result(spark: SparkSession, output: str) -> DataFrame | None:
    """The result written by the latest batch of a complete-mode report."""
    batches = [int(n.split("=", 1)[1]) for n in list_dir(spark, output) if n.startswith("batch=")]
    if not batches:
        return None
    return spark.read.parquet(f"{output}/batch={max(batches)}")


__all__ = ["StreamSinks", "sink_roots", "snapshot_dimensions", "read_feed_stream",
           "read_feed_text_stream", "stream_enrich", "feed_batch_writer", "stream_to_warehouse",
           "load_progress", "feed_reconciliation", "finish_stopped_batches", "read_stream_fact", "read_sink", "upload_batch_writer",
           "stream_uploaded_feed", "store_quarterly_sales_stream", "start_store_quarterly_sales",
           "read_latest_result", "load_id"]
