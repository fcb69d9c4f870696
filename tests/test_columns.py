"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailstar.functions import columns
from retailstar.plans import audits
from retailstar.functions import columns as C


def _one_col(spark, values, ddl="t string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_price_reads_suffix_prefix_commas_and_sign(spark):
    texts = ["12.99$", "$12.99", "1,299.99$", "-3.50$", " 45.99$ ", "75.99", "12.345$", "12.355",
             "n/a", "TBD", "", None, "1.2.3", "$", "-", ".5"]
    got = [r[0] for r in _one_col(spark, texts).select(C.clean_price("t")).collect()]
    assert got == [Decimal("12.99"), Decimal("12.99"), Decimal("1299.99"), Decimal("-3.50"),
                   Decimal("45.99"), Decimal("75.99"), Decimal("12.35"), Decimal("12.36"),
                   None, None, None, None, None, None, None, Decimal("0.50")]


def test_price_or_zero_stores_zero_for_unreadable(spark):
    got = [r[0] for r in _one_col(spark, ["n/a", None, "5$"]).select(C.price_or_zero("t")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("5.00")]


def test_parse_order_date_is_lenient_like_the_till(spark):
    cases = {
        "01/05/2019 9:30": dt.datetime(2019, 1, 5, 9, 30),
        "1/5/2019 9:30": dt.datetime(2019, 1, 5, 9, 30),
        "1/5/2019 9:5": dt.datetime(2019, 1, 5, 9, 5),
        "02/30/2019 0:00": dt.datetime(2019, 3, 2, 0, 0),
        "13/01/2019 0:00": dt.datetime(2020, 1, 1, 0, 0),
        "1/5/2019 24:00": dt.datetime(2019, 1, 6, 0, 0),
        "1/5/2019 9:30:45": dt.datetime(2019, 1, 5, 9, 30),
        "1/5/2019 9:30 PM": dt.datetime(2019, 1, 5, 9, 30),
        "1/5/19 9:30": dt.datetime(19, 1, 5, 9, 30),
        "  3/25/2020 14:43  ": dt.datetime(2020, 3, 25, 14, 43),
        "1/5/2019": None,
        "2019-01-05 09:30:00": None,
        "00/00/0000 0:00": None,
        "n/a": None,
        "": None,
        None: None,
        "12/31/9999 24:00": None,
    }
    df = _one_col(spark, list(cases))
    got = [r[0] for r in df.select(C.parse_order_date("t")).collect()]
    assert got == list(cases.values())


def test_round_half_even_and_no_negative_zero(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.2,), (-0.4,), (1.005,)], "x double")
    got = [r[0] for r in df.select(C.round_half_even("x", 0)).collect()]
    assert got == [2.0, 4.0, 0.0, 0.0, 1.0]
    assert all(str(v) != "-0.0" for v in got)
    two = [r[0] for r in df.select(C.round_half_even("x", 2)).collect()]
    assert two[:4] == [2.5, 3.5, -0.2, -0.4]


def test_outlier_flag_is_strict_and_exact(spark):
    df = spark.createDataFrame([(Decimal("1"),), (Decimal("1"),), (Decimal("4"),)], "v decimal(10,2)")
    total = df.agg(F.sum("v")).first()[0]
    got = [r[0] for r in df.select(C.outlier_flag("v", F.lit(total), F.lit(3))).collect()]
    assert got == ["NORMAL", "NORMAL", "NORMAL"]
    got5 = [r[0] for r in df.select(C.outlier_flag(F.lit(Decimal("4.01")), F.lit(total), F.lit(3)))
            .limit(1).collect()]
    assert got5 == ["OUTLIER"]


def test_calendar_parts_day_type_season_half(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 5, 9, 30),), (dt.datetime(2019, 7, 1, 0, 0),),
                                (dt.datetime(2019, 12, 31, 23, 59),), (None,)], "ts timestamp_ntz")
    rows = df.select(C.calendar_part("ts", "quarter"), C.day_type("ts"), C.season("ts"),
                     C.half_year("ts")).collect()
    assert [tuple(r) for r in rows] == [(1, "Weekend", "Winter", 1), (3, "Weekday", "Summer", 2),
                                        (4, "Weekday", "Winter", 2), (None, "Weekday", None, 2)]


def test_parse_int_text_rejects_non_integers_and_overflow(spark):
    texts = ["5", " 5 ", "-3", "2.0", "abc", "1e2", "", None, "9223372036854775807",
             "9223372036854775808", "2147483648"]
    df = _one_col(spark, texts)
    longs = [r[0] for r in df.select(C.parse_int_text("t", "bigint")).collect()]
    ints = [r[0] for r in df.select(C.parse_int_text("t", "int")).collect()]
    assert longs == [5, 5, -3, None, None, None, None, None, 9223372036854775807, None, 2147483648]
    assert ints[-1] is None and ints[:3] == [5, 5, -3]


def test_year_range_reaches_the_parquet_scan(spark, scratch):
    df = spark.createDataFrame([(dt.datetime(2019, 5, 1),), (dt.datetime(2020, 5, 1),)], "ts timestamp_ntz")
    df.write.parquet(f"{scratch}/t")
    scan = spark.read.parquet(f"{scratch}/t").where(C.year_range("ts", 2019))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts" in plan
    assert scan.count() == 1


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # no 2:30 there on that day
    try:
        feed = spark.sql("select 'f' as file_name, '3/10/2019 2:30' as order_date, "
                         "timestamp_ntz'2019-03-12 02:30:00' as received_at")
        late = audits.late_feed_lines(feed).first()
        text = feed.select(columns.format_order_date(F.lit("2019-03-10 02:30:00").cast("timestamp_ntz"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (late.late_rows, late.max_delay_minutes) == (1, 2880)
    assert text == "2019-03-10 02:30:00"
