"""Helpers that run a DuckDB statement over the same Parquet tables and compare
its rows with a Spark DataFrame's."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("film_catalog", "film_batches", "fetch_requests", "api_responses")


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__) if not isinstance(v, (int, float)) else "n",
                                             v) for v in row)


def values_equal(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
        return a == b
    return a == b


def rows_equal(left, right, ordered: bool, tol=1e-9):
    """True when both row lists agree (as sequences when ordered, else as multisets)."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(values_equal(x, y, tol) for x, y in zip(a, b)):
            return False, f"row {i} differs: {a} vs {b}"
    return True, ""
