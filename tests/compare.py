"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("wq_results", "site_lookups", "geocode_lookups", "state_shapes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "as_integer_ratio") or type(v).__name__ == "Decimal":
        return norm(float(v), digits)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(norm(x, 6) if isinstance(x, float) else x)) for x in row)


def normalised(rows):
    return sorted((tuple(norm(x, 15) for x in r) for r in rows), key=_sort_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_result, duck_rows):
    """Same multiset of rows; floats agree to 1e-7 relative (1e-9 absolute near zero)."""
    got = normalised(spark_rows(spark_result) if hasattr(spark_result, "collect") else spark_result)
    want = normalised(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert _close(g, w), f"first difference:\nspark  {g}\nduckdb {w}"
