"""Streaming loads equal the batch load, across a restart and a replayed batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.operators import dimensions, enrich
from retailstar.plans import warehouse
from retailstar.plans.star import Star, star_from_catalog
from retailstar.sources import sinks
from retailstar.streaming import feed_stream as fs
from tests import golden


def _star(spark, scratch):
    customer_file, product_file, feed = golden.frames(spark)
    products = dimensions.load_products(product_file)
    star = Star(customers=dimensions.load_customers(customer_file), products=products,
                stores=dimensions.derive_stores(products),
                suppliers=dimensions.derive_suppliers(products), fact=None)
    return fs.snapshot_dimensions(spark, star, f"{scratch}/dims"), feed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stream_load_survives_restart_and_replay(spark, scratch):
    star, feed = _star(spark, scratch)
    expected = enrich.enrich_transactions(enrich.type_transactions(feed), star.products, star.customers)
    landing, roots, checkpoint = f"{scratch}/landing", fs.sink_roots(f"{scratch}/sinks"), f"{scratch}/cp"
    halves = [feed.where(F.col("order_id") <= 3), feed.where(F.col("order_id") > 3)]
    halves[0].coalesce(1).write.parquet(f"{landing}/part=1")
    fs.stream_to_warehouse(fs.read_feed_stream(spark, landing, 1), star, roots, checkpoint).awaitTermination()
    halves[1].coalesce(1).write.parquet(f"{landing}/part=2")
    fs.stream_to_warehouse(fs.read_feed_stream(spark, landing, 1), star, roots, checkpoint).awaitTermination()
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    fs.feed_batch_writer(star, roots, fs.load_id(spark, checkpoint))(halves[1].select(*schemas.ORDER_FEED_COLUMNS), last)
    got = fs.read_stream_fact(spark, roots).select(*schemas.FACT_COLUMNS)
    assert _rows(got) == _rows(expected)
    progress = fs.load_progress(spark, roots).first()
    assert tuple(progress) == (9, 2, 0)
    assert fs.read_sink(spark, roots.rejects).count() == 2


def test_streaming_quarterly_sales_keep_state(spark, scratch):
    star, feed = _star(spark, scratch)
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    feed.where(F.col("order_id") <= 4).write.parquet(f"{landing}/part=1")
    fs.start_store_quarterly_sales(fs.read_feed_stream(spark, landing), star, out, checkpoint).awaitTermination()
    feed.where(F.col("order_id") > 4).write.parquet(f"{landing}/part=2")
    fs.start_store_quarterly_sales(fs.read_feed_stream(spark, landing), star, out, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in fs.read_latest_result(spark, out).collect())
    assert got == [("Store A", 2019, 1, 60.5), ("Store A", 2019, 3, 90.25),
                   ("Store B", 2019, 1, 10.0), ("Store B", 2019, 4, 50.0), ("Store B", 2020, 1, 5.0)]


def test_uploaded_text_stream_applies_header_rule_per_file(spark, scratch):
    star, feed = _star(spark, scratch)
    expected = enrich.enrich_transactions(enrich.type_transactions(feed), star.products, star.customers)
    landing, roots, checkpoint = f"{scratch}/landing", fs.sink_roots(f"{scratch}/sinks"), f"{scratch}/cp"
    text = spark.createDataFrame(golden.feed_text_rows("upload_1.csv"), fs.FEED_TEXT_DDL)
    text.write.parquet(f"{landing}/part=1")
    fs.stream_uploaded_feed(fs.read_feed_text_stream(spark, landing), star, roots, checkpoint).awaitTermination()
    fs.stream_uploaded_feed(fs.read_feed_text_stream(spark, landing), star, roots, checkpoint).awaitTermination()
    got = fs.read_stream_fact(spark, roots).select(*schemas.FACT_COLUMNS)
    assert _rows(got) == _rows(expected)


def test_new_checkpoint_keeps_what_earlier_loads_wrote(spark, scratch):
    star, feed = _star(spark, scratch)
    customer_file, product_file, _ = golden.frames(spark)
    warehouse.build_warehouse(spark, customer_file, product_file, "golden_stream", f"{scratch}/warehouse", reset=True)
    roots = fs.sink_roots(f"{scratch}/sinks", ledger=True, fact_table="golden_stream.sales_fact")
    feed = feed.withColumn("file_name", F.concat(F.lit("file-"), F.col("order_id") % 3))

    def load(checkpoint):
        stream = fs.read_feed_stream(spark, f"{scratch}/landing", 1)
        fs.stream_to_warehouse(stream, star, roots, f"{scratch}/{checkpoint}").awaitTermination()

    def land(part):
        feed.where(F.col("order_id") % 3 == part).coalesce(1).write.parquet(f"{scratch}/landing/part={part}")

    land(0)
    land(1)
    load("first")
    land(2)
    load("second")
    expected = enrich.enrich_transactions(enrich.type_transactions(feed), star.products, star.customers)
    spark.catalog.refreshTable("golden_stream.sales_fact")
    assert _rows(star_from_catalog(spark, "golden_stream").fact.select(*schemas.FACT_COLUMNS)) == _rows(expected)


def test_repeated_delivery_leaves_one_copy(spark, scratch):
    star, feed = _star(spark, scratch)
    customer_file, product_file, _ = golden.frames(spark)
    warehouse.build_warehouse(spark, customer_file, product_file, "golden_replay", f"{scratch}/warehouse", reset=True)
    fact = enrich.enrich_transactions(enrich.type_transactions(feed), star.products, star.customers)
    for delivery in ("a", "b", "a"):
        sinks.deliver_fact(fact, "golden_replay.sales_fact", delivery)
    spark.catalog.refreshTable("golden_replay.sales_fact")
    assert spark.table("golden_replay.sales_fact").count() == 2 * fact.count()


def test_stop_before_the_record_and_a_new_checkpoint_load_each_file_once(spark, scratch, monkeypatch):
    star, feed = _star(spark, scratch)
    roots = fs.sink_roots(f"{scratch}/sinks", ledger=True)
    feed.coalesce(1).write.parquet(f"{scratch}/landing")
    record = fs._record_files

    def stop(*_):
        raise RuntimeError("stopped midway")

    for checkpoint, step in (("first", stop), ("second", record), ("second", record)):
        monkeypatch.setattr(fs, "_record_files", step)
        query = fs.stream_to_warehouse(fs.read_feed_stream(spark, f"{scratch}/landing"), star, roots, f"{scratch}/{checkpoint}")
        try:
            query.awaitTermination()
        except Exception:
            assert step is stop
    assert fs.read_stream_fact(spark, roots).count() == 9
    assert [tuple(row) for row in fs.feed_reconciliation(spark, roots).collect()] == [("feed_1.csv", 9, 2, 0)]


def test_withdrawn_files_leave_every_output_and_can_be_loaded_again(spark, scratch, monkeypatch):
    star, feed = _star(spark, scratch)
    customer_file, product_file, _ = golden.frames(spark)
    warehouse.build_warehouse(spark, customer_file, product_file, "golden_withdraw", f"{scratch}/warehouse", reset=True)
    roots = fs.sink_roots(f"{scratch}/sinks", ledger=True, fact_table="golden_withdraw.sales_fact")
    feed = feed.withColumn("file_name", F.concat(F.lit("file-"), F.col("order_id") % 3))
    feed.coalesce(1).write.parquet(f"{scratch}/landing")

    def load(checkpoint):
        fs.stream_to_warehouse(fs.read_feed_stream(spark, f"{scratch}/landing"), star, roots, f"{scratch}/{checkpoint}").awaitTermination()

    def expected(rows):
        return _rows(sinks.with_order_year(enrich.enrich_transactions(enrich.type_transactions(rows), star.products, star.customers)))

    load("first")
    wrong, record = feed.where("file_name = 'file-2'"), fs._record_files

    def stop(*_):
        raise RuntimeError("stopped midway")

    monkeypatch.setattr(fs, "_record_files", stop)
    with pytest.raises(RuntimeError):
        fs.withdraw_files(wrong, roots)
    monkeypatch.setattr(fs, "_record_files", record)
    for _ in range(2):
        fs.withdraw_files(wrong, roots)
        assert _rows(fs.read_stream_fact(spark, roots)) == expected(feed.where("file_name <> 'file-2'"))
    assert {row.file_name for row in fs.feed_reconciliation(spark, roots).collect()} == {"file-0", "file-1"}
    assert fs.read_sink(spark, roots.rejects).where("file_name = 'file-2'").count() == 0
    load("second")
    assert _rows(fs.read_stream_fact(spark, roots)) == expected(feed)


def test_lasting_view_follows_loads(spark, scratch):
    star, feed = _star(spark, scratch)
    customer_file, product_file, _ = golden.frames(spark)
    warehouse.build_warehouse(spark, customer_file, product_file, "golden_view", f"{scratch}/warehouse", reset=True)
    view = warehouse.create_quarterly_view(spark, "golden_view")
    assert spark.newSession().table(view).count() == 0
    fact = enrich.enrich_transactions(enrich.type_transactions(feed), star.products, star.customers)
    sinks.append_fact(fact, "golden_view.sales_fact")
    assert sorted(tuple(row) for row in spark.newSession().table(view).collect()) == [
        ("Store A", 2019, 1, 60.5), ("Store A", 2019, 3, 90.25), ("Store B", 2019, 1, 10.0), ("Store B", 2019, 4, 50.0),
        ("Store B", 2020, 1, 5.0)]
