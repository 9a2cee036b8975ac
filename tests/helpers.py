"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from bankmart.plans.sql import reference_sql

RAW_TABLES = (
    "bank_districts", "bank_accounts", "bank_clients", "dispositions", "cards",
    "loans", "standing_orders", "bank_transactions", "delivery_archives",
)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalize(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_reference(df, tables_dir: str, name: str):
    """The Spark result equals the reference SQL's result as a multiset of rows."""
    cols, expected = duck_rows(tables_dir, reference_sql(name))
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = normalize(df.collect())
    want = normalize(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{name}: {sum(got.values())} rows vs {sum(want.values())}; "
            f"unexpected {extra}; missing {missing}"
        )
