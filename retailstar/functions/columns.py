"""Scalar column functions of the warehouse.

Each function takes and returns ``Column`` objects and is built only from
``pyspark.sql.functions``; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- prices

#: Characters removed from price text before it is read: blanks, dollar signs
#: and thousands commas.
PRICE_NOISE = r"[\s$,]"
#: What must remain for the price to be readable: an optionally signed decimal.
PRICE_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def clean_price(text: ColumnOrName) -> Column:
    """Read price text such as ``12.99$``, ``$1,299.99`` or ``-3.50$`` as ``decimal(10,2)``.

    Blanks, ``$`` signs and commas are removed; what remains must be an
    optionally signed decimal number, which is rounded half up to two places.
    Anything else, including null or empty text, gives null.
    """
    stripped = F.regexp_replace(_col(text), PRICE_NOISE, "")
    exact = stripped.try_cast("decimal(38,18)")
    rounded = F.round(exact, 2).try_cast("decimal(10,2)")
    return F.when(stripped.rlike(PRICE_NUMBER), rounded)


def price_or_zero(text: ColumnOrName) -> Column:
    """The product load's price: :func:`clean_price`, or 0.00 when the text is unreadable."""
    return F.coalesce(clean_price(text), F.lit(0).cast("decimal(10,2)"))


# ---------------------------------------------------------------- order times

#: Order time as typed at the till: optional leading blanks, month/day/year,
#: one or more spaces, hour:minute, each field 1 to 4 digits; the rest of the
#: text (seconds, AM/PM, anything) is ignored.
ORDER_TIME_PATTERN = r"^ *([0-9]{1,4})/([0-9]{1,4})/([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4})"


def order_time_parts(text: ColumnOrName) -> Column:
    """The five numbers of order-time text (month, day, year, hour, minute) as ``array<int>``.

    One regular-expression match takes the leading ``m/d/y h:mi`` of the
    text; text that does not match gives an array without five numbers.
    """
    matched = F.ltrim(F.regexp_extract(_col(text), ORDER_TIME_PATTERN, 0))
    return F.split(matched, "[/: ]+").try_cast("array<int>")


def order_time_from_parts(parts: ColumnOrName) -> Column:
    """The order time of :func:`order_time_parts`, or null.

    1 January of year y, plus m-1 months, d-1 days, h hours and mi minutes;
    null when a number is missing or the result lies outside years 1 to 9999.
    """
    p = _col(parts)
    month, day, year, hour, minute = [F.try_element_at(p, F.lit(i)) for i in range(1, 6)]
    first_day = F.lit("0001-01-01").cast("date")
    date = F.date_add(F.add_months(first_day, (year - 1) * 12 + month - 1), day - 1)
    value = date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute)
    return F.when(F.year(value).between(1, 9999), value)


def parse_order_date(text: ColumnOrName) -> Column:
    """Read order-time text leniently into ``timestamp_ntz``.

    The value is 1 January of year y, plus m-1 months, d-1 days, h hours and
    mi minutes, so out-of-range fields roll over (``2/30/2019 0:00`` is
    2 March). Text that does not match, or a result outside years 1 to 9999,
    gives null. To parse a column that later filters test, prefer
    :func:`with_order_time`, which matches the text once per row.
    """
    return order_time_from_parts(order_time_parts(text))


def with_order_time(df, text: str, out: str, keep_text: str | None = None):
    """Add ``out``, the order time parsed from column ``text``, computed once per row.

    Catalyst pushes filters below projections by substituting the
    expression of a column, and filter conditions get no common
    subexpression elimination: a filter on a parsed time would repeat the
    whole parse for every condition, in one generated method. The numbers
    and then the time are therefore each produced by a one-element
    generator, which filters are not pushed through, so later filters read
    a plain column. ``keep_text`` names a column that keeps the original
    text, if wanted.
    """
    extra = [F.col(text).alias(keep_text)] if keep_text else []
    split = df.select("*", *extra, F.explode(F.array(order_time_parts(text))).alias("__time_parts"))
    timed = split.select("*", F.explode(F.array(order_time_from_parts("__time_parts"))).alias(out))
    return timed.drop("__time_parts")


def format_order_date(ts: ColumnOrName) -> Column:
    """Render a zone-less timestamp as ``yyyy-MM-dd HH:mm:ss``, whatever the session's time zone."""
    return F.substring_index(_col(ts).cast("timestamp_ntz").cast("string"), ".", 1)


def year_range(ts: ColumnOrName, year: int) -> Column:
    """``ts`` lies in calendar year ``year``, written as a half-open range so it can be pushed down."""
    start = _dt.datetime(year, 1, 1)
    end = _dt.datetime(year + 1, 1, 1)
    c = _col(ts)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))


# ---------------------------------------------------------------- calendar

_CALENDAR = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "dayofweek": F.dayofweek,
}


def calendar_part(ts: ColumnOrName, part: str) -> Column:
    """Year, quarter, month or day of week (Sunday is 1) of a timestamp, as ``int``."""
    return _CALENDAR[part](_col(ts)).cast("int")


def day_type(ts: ColumnOrName) -> Column:
    """``Weekend`` on Saturday and Sunday, otherwise ``Weekday`` (also for null)."""
    return F.when(F.dayofweek(_col(ts)).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def season(ts: ColumnOrName) -> Column:
    """Meteorological season of the month; null stays null."""
    m = F.month(_col(ts))
    return (F.when(m.isin(3, 4, 5), F.lit("Spring"))
            .when(m.isin(6, 7, 8), F.lit("Summer"))
            .when(m.isin(9, 10, 11), F.lit("Fall"))
            .when(m.isin(12, 1, 2), F.lit("Winter")))


def half_year(ts: ColumnOrName) -> Column:
    """1 for January to June, 2 for July to December."""
    return F.when(F.month(_col(ts)) <= 6, F.lit(1)).otherwise(F.lit(2))


# ---------------------------------------------------------------- measures

def round_half_even(x: ColumnOrName, scale: int = 0) -> Column:
    """Round a double half to even to ``scale`` places, never giving -0.0."""
    factor = float(10 ** scale)
    value = F.rint(_col(x).cast("double") * F.lit(factor)) / F.lit(factor)
    return value + F.lit(0.0)


def outlier_flag(value: ColumnOrName, total: ColumnOrName, count: ColumnOrName,
                 factor: int = 2) -> Column:
    """``OUTLIER`` when value is strictly above ``factor`` times the mean ``total / count``.

    Decided exactly as ``value * count > factor * total``, so decimal inputs
    never meet a rounded mean.
    """
    above = _col(value) * _col(count) > F.lit(factor) * _col(total)
    return F.when(above, F.lit("OUTLIER")).otherwise(F.lit("NORMAL"))


# ---------------------------------------------------------------- text fields

#: An integer written as text: optional minus sign and digits, blanks around it allowed.
INTEGER_TEXT = r"^[ \t]*-?[0-9]+[ \t]*$"


def parse_int_text(text: ColumnOrName, type_name: str = "bigint") -> Column:
    """Read an integer field of a text feed; null when it is not an integer or does not fit."""
    t = _col(text)
    digits = F.regexp_replace(t, r"^[ \t]+|[ \t]+$", "")
    return F.when(t.rlike(INTEGER_TEXT), digits.try_cast(type_name))
