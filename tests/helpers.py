"""Comparison helpers: rows of Spark and DuckDB results as canonical, sorted tuples."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

SHARED_TABLES = (
    "shop_orders", "order_payments", "shop_customers", "arm_assignments", "shop_clicks",
    "orders", "lineitem", "customer", "nation", "events",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SHARED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, rel=1e-9):
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    for i, (ra, rb) in enumerate(zip(got, want)):
        assert len(ra) == len(rb), f"row {i}: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            assert close(x, y, rel), f"row {i}: {ra} vs {rb}"
