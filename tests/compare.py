"""Compare a Spark result with a DuckDB check query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["session_events", "session_frames", "product_changes", "product_frames",
          "product_catalog", "writer_schemas"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duckdb_rows(table_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def spark_rows(df, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def assert_same(df, table_dir: str, sql: str, columns: list[str] | None = None, show: int = 5):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duckdb_rows(table_dir, sql, columns)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}")
    return sum(got.values())
