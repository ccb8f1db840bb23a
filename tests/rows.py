"""Small frames built by the tests; timestamps are UTC."""

from __future__ import annotations

import datetime as dt

from meterflow.schemas import READING_SCHEMA, SITE_SCHEMA

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0, month: int = 3, year: int = 2026) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute, second, tzinfo=UTC)


def readings(spark, rows):
    """Rows of (site_id, reading_ts, consumption_kw, ingested_at, source_file)."""
    return spark.createDataFrame(rows, READING_SCHEMA)


def sites(spark, rows):
    """Rows of (site_id, site_type, region, base_load_kw, install_date)."""
    return spark.createDataFrame(rows, SITE_SCHEMA)


def _order(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def as_set(df, *cols):
    """The rows as a sorted list of tuples, NULLs first; a multiset comparison."""
    rows = df.select(*cols).collect() if cols else df.collect()
    return sorted((tuple(r) for r in rows), key=_order)


def assert_close_rows(left, right, rel=1e-9):
    """Same multiset of rows, floats equal within ``rel`` (summation order may differ)."""
    import math

    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) or (math.isnan(x) and math.isnan(y)), (a, b)
            else:
                assert x == y, (a, b)
