"""Compare a Spark result with SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = [
    "bar_batches", "detail_responses", "symbol_pages", "curve_catalog", "yield_records",
    "series_observations", "statement_docs", "index_posts", "naics_list", "sic_list",
    "sic_naics_map",
]


def duck(landing: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        path = os.path.join(landing, f"{feed}.parquet")
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(landing: str, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in duck(landing).sql(sql).fetchall()]


def assert_same(df, landing: str, sql: str, ordered: bool = False) -> None:
    got, want = rows_of(df), sql_rows(landing, sql)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
