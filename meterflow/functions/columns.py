"""Column expressions: validity, calendar parts, durations and stable hashing.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Calendar parts follow the session time zone, which the jobs pin to
UTC (:func:`meterflow.session.pin_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.schemas import VALID_MAX_KW, VALID_MIN_KW


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_reading(
    value: str | Column = "consumption_kw",
    lo: float = VALID_MIN_KW,
    hi: float = VALID_MAX_KW,
) -> Column:
    """True for a non-NULL, non-NaN value in ``[lo, hi)``; never NULL.

    A NULL value makes the first term false and so the whole conjunction false,
    which keeps the predicate two-valued and lets the NULL and range tests reach
    the Parquet scan as pushed filters. Spark orders NaN above every number, so
    ``NaN < hi`` is already false; the explicit NaN test keeps the rule readable.
    """
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (v >= F.lit(lo)) & (v < F.lit(hi))


def invalid_reading(
    value: str | Column = "consumption_kw",
    lo: float = VALID_MIN_KW,
    hi: float = VALID_MAX_KW,
) -> Column:
    """Exact complement of :func:`valid_reading`: NULL, NaN, below lo or from hi up."""
    return ~valid_reading(value, lo, hi)


def date_parts(ts: str | Column = "reading_ts") -> dict[str, Column]:
    """``year``, ``month`` and ``day`` of a timestamp, as in the raw folder names."""
    t = _col(ts)
    return {"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t)}


def calendar_parts(ts: str | Column = "reading_hour") -> dict[str, Column]:
    """``hour_of_day`` (0-23) and ``day_of_week`` (1 = Sunday to 7 = Saturday)."""
    t = _col(ts)
    return {"hour_of_day": F.hour(t), "day_of_week": F.dayofweek(t)}


def hour_bucket(ts: str | Column = "reading_ts") -> Column:
    """The timestamp truncated to its hour."""
    return F.date_trunc("hour", _col(ts))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds as a double, with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def hash_unit(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A number in [0, 1) that depends only on the seed, a purpose and the keys.

    Unlike ``rand`` or ``sample``, it does not change with partitioning, so a
    sample or split taken with it is the same on every rerun. The first eight hex
    digits of ``md5("seed:purpose:key1|key2|...")`` are read as an unsigned
    32-bit integer and divided by 2^32; a NULL key is written as ``\\N``.
    Different purposes give independent draws for the same row.
    """
    parts = [F.coalesce(_col(k).cast("string"), F.lit("\\N")) for k in keys]
    text = F.concat(F.lit(f"{seed}:{purpose}:"), F.concat_ws("|", *parts))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2**32))
