"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["training_log", "class_catalog", "move_catalog", "position_catalog",
          "class_attendance", "moves_practiced", "positions_practiced"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of(df.collect())


def diff(expected: Counter, got: Counter, limit: int = 5) -> str:
    missing = list((expected - got).items())[:limit]
    extra = list((got - expected).items())[:limit]
    return f"missing={missing} extra={extra}"
