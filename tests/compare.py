"""Helpers to compare Spark results with DuckDB results row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["provider_records", "provider_loaded", "provider_lines", "landed_files", "rule_catalog", "zip_prefix_states",
          "customer", "orders", "events"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, float) or not math.isnan(x) else "nan")
                 for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return normalize(con.execute(sql).fetchall())


def same_value(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(same_value(a, b) for a, b in zip(g, w)), f"{g} != {w}"
