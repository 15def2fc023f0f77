"""Helpers to run check SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("enrollments", "activity_log", "offline_log", "courses")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return out


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        return (1, str(v))

    return tuple(one(v) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-9):
    """The Spark DataFrame and the DuckDB query give the same multiset of rows (same column names)."""
    con = duck(data_dir)
    expected = con.execute(sql).df()
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    exp_rows = [tuple(_py(v) for v in r) for r in expected.itertuples(index=False)]
    got_rows = [tuple(_py(v) for v in r) for r in got_rows]
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    got_sorted = sorted(got_rows, key=_key)
    exp_sorted = sorted(exp_rows, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            assert _close(a, b, rel_tol), (g, e)


def _py(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_py(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (AttributeError, ValueError):
            return v
    return v


def _close(a, b, rel_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime) and all(
        isinstance(v, datetime.date) for v in (a, b)
    ):
        a = a.date() if isinstance(a, datetime.datetime) else a
        b = b.date() if isinstance(b, datetime.datetime) else b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9)
    return a == b
