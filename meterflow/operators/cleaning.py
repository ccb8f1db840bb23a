"""Validation, quarantine and deduplication of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import date_parts, invalid_reading, valid_reading
from meterflow.schemas import READING_KEY, VALID_MAX_KW, VALID_MIN_KW


def with_date_parts(df: DataFrame, ts: str = "reading_ts") -> DataFrame:
    """Add ``year``, ``month`` and ``day`` of ``ts``, the raw folders' date parts."""
    return df.withColumns(date_parts(ts))


def valid_readings(
    df: DataFrame,
    value: str = "consumption_kw",
    lo: float = VALID_MIN_KW,
    hi: float = VALID_MAX_KW,
) -> DataFrame:
    """Rows whose value is not NULL, not NaN and in ``[lo, hi)``.

    A range check, not anomaly detection: a spike below ``hi`` passes.
    """
    return df.where(valid_reading(value, lo, hi))


def rejected_readings(
    df: DataFrame,
    value: str = "consumption_kw",
    lo: float = VALID_MIN_KW,
    hi: float = VALID_MAX_KW,
) -> DataFrame:
    """The distinct rows that fail :func:`valid_readings`, NULL values included.

    This is the set difference ``df EXCEPT DISTINCT valid``, written as one scan
    with a filter: identical bad rows collapse to one, and rows that differ in
    any column stay apart. No reason is recorded.
    """
    return df.where(invalid_reading(value, lo, hi)).distinct()


def _first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The row of each key that has no predecessor in ``order``.

    Written as "no previous row" rather than ``row_number() == 1``: for the
    latter Spark adds a per-task top-1 step before the shuffle, which sorts
    every task's rows but removes little when repeats are rare, as with
    readings. Here rows are sorted once, after the shuffle by key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_prev", F.lag(F.lit(1)).over(w)).where(F.col("_prev").isNull()).drop("_prev")


def dedup_lowest(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    value: str = "consumption_kw",
    tie_breakers: Sequence[str] = ("ingested_at", "source_file"),
) -> DataFrame:
    """One row per key: the one with the lowest ``value``.

    Ties on the value go to the earliest ``tie_breakers``, so reruns keep the
    same row. Apply after validation, so an invalid row never displaces a valid
    one. The key includes the timestamp, so even a very busy site is spread over
    many tasks.
    """
    present = [c for c in tie_breakers if c in df.columns]
    order = [F.col(value).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in present]
    return _first_per_key(df, keys, order)


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    version: str = "ingested_at",
    tie_breakers: Sequence[str] = ("consumption_kw", "source_file"),
) -> DataFrame:
    """One row per key: the one with the greatest ``version`` (ingested last).

    Rows tied on the version go to the smallest ``tie_breakers``.
    """
    present = [c for c in tie_breakers if c in df.columns]
    order = [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in present]
    return _first_per_key(df, keys, order)
