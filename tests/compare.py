"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import decimal
import math

import duckdb

RAW_TABLES = ["product_file", "customer_file", "order_feed", "feed_text"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables registered as views under their names."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalised(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def same_rows(spark_rows, duck_rows) -> bool:
    return normalised(spark_rows) == normalised(duck_rows)
