"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ["topic_messages", "stream_commits", "station_current", "silver_lineage", "weather_pages",
          "bronze_controls", "silver_controls", "spec_files"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    idx = [rel.columns.index(c) for c in cols]
    return cols, [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same(df, con, sql, drop=()):
    s_cols, s_rows = spark_rows(df, drop)
    d_cols, d_rows = duck_rows(con, sql, drop)
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = collections.Counter(s_rows), collections.Counter(d_rows)
    only_s, only_d = s - d, d - s
    assert not only_s and not only_d, (
        f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {list(only_s.items())[:3]}; "
        f"only in DuckDB: {list(only_d.items())[:3]}")
