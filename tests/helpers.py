"""Comparing Spark results with DuckDB reference SQL or with brute-force Python."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A session zone other than UTC shows that the SQL does not depend on it.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    def k(x):
        if isinstance(x, float):
            return (1, f"{x:.6g}")
        if isinstance(x, tuple):
            return (2, str(tuple(k(y) for y in x)))
        return (0 if x is None else 3, str(x))
    return tuple(k(x) for x in row)


def close(a, b, tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, tol=1e-9):
    """Multiset equality of two row lists, doubles compared with a relative tolerance."""
    a = sorted((tuple(norm(x) for x in r) for r in actual), key=_key)
    b = sorted((tuple(norm(x) for x in r) for r in expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert close(x, y, tol), f"row {x} != expected {y}"


def assert_matches_sql(df, folder: str, sql: str, tol=1e-9):
    con = duck(folder)
    res = con.sql(sql)
    assert df.columns == res.columns, f"columns {df.columns} != {res.columns}"
    assert not any("TIME ZONE" in str(t) for t in res.types), "timestamps must be UTC wall time"
    assert_same_rows(df.collect(), res.fetchall(), tol)
