"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("site_reference", "meter_readings", "late_readings", "live_readings")


def duckdb_rows(tables_dir: str, sql: str):
    """The SQL result as an Arrow table, which keeps NULL and NaN apart."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetch_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if pd.isna(v):
            return None
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.value // 1000
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__), x if not isinstance(x, float) else round(x, 6)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def arrow_rows(table) -> list[tuple]:
    names = table.column_names
    return [tuple(_norm(r[n]) for n in names) for r in table.to_pylist()]


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a == b:
        return True
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return False


def assert_same_rows(df, tables_dir: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows."""
    expected = duckdb_rows(tables_dir, sql)
    if columns is None:
        columns = df.columns
    assert list(expected.column_names) == list(columns), (expected.column_names, columns)
    got = sorted(spark_rows(df.select(*columns)), key=_key)
    want = sorted(arrow_rows(expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"row differs: {g} != {w}"
    return len(got)
