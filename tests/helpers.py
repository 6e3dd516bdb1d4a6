"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from contextlib import contextmanager
from decimal import Decimal

import duckdb

TABLES = ["ad_log", "archive_lines", "ad_events", "window_summaries", "profile_partials", "events"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(spark_df, con, sql: str):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    mismatch = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatch, mismatch[:3]


@contextmanager
def many_ranges(spark):
    """Keep small shuffles in as many parts as large ones, so that keys span several sorted ranges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.unset(name)
