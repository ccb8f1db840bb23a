"""Event-time aggregations of streams (and of batches: the same code runs on both).

A watermark is the greatest event time seen minus a delay. Windows are kept
in state until the watermark passes their end, then appended once; rows that
arrive for a window already closed are dropped, with no side output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.schemas import MINUTE_WINDOW, WATERMARK_DELAY


def with_lateness(df: DataFrame, ts: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare ``ts`` as event time with a watermark ``delay`` behind the latest seen."""
    return df.withWatermark(ts, delay)


def _window(ts: str, size: str, slide: str | None) -> F.Column:
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def windowed_mean(
    df: DataFrame,
    keys: Sequence[str] = ("site_id",),
    ts: str = "reading_ts",
    value: str = "consumption_kw",
    size: str = MINUTE_WINDOW,
    slide: str | None = None,
) -> DataFrame:
    """Mean of ``value`` per key over windows ``[start, end)`` aligned to the epoch.

    Tumbling without ``slide``; with it, each row falls into ``size / slide``
    windows. NULL values are ignored; a window of only NULLs has a NULL mean.
    """
    return df.groupBy(_window(ts, size, slide), *keys).agg(F.avg(value).alias("avg_consumption_kw"))


def windowed_stats(
    df: DataFrame,
    keys: Sequence[str] = ("site_id",),
    ts: str = "reading_ts",
    value: str = "consumption_kw",
    size: str = MINUTE_WINDOW,
    count_name: str = "nb_readings",
    with_peak: bool = False,
) -> DataFrame:
    """Mean, optionally peak, and row count of ``value`` per key and tumbling window."""
    aggs = [F.avg(value).alias("avg_consumption_kw")]
    if with_peak:
        aggs.append(F.max(value).alias("peak_consumption_kw"))
    aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(_window(ts, size, None), *keys).agg(*aggs)


def drop_redeliveries(df: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Keep one row per message id among rows within the watermark delay.

    State for an id is dropped once the watermark passes its event time plus
    the delay, so it stays bounded however long the stream runs.
    """
    return df.dropDuplicatesWithinWatermark([id_col])


def silences(events: DataFrame, max_silence: str = "2 hours", key: str = "site_id", ts: str = "event_ts") -> DataFrame:
    """The times at which a meter had sent nothing for longer than ``max_silence``.

    Events of a site that follow each other within that time, or exactly at its end, form one session. It closes once the watermark passes
    its end, which is when the silence is certain. State is one row per open session.
    """
    gap = F.expr(f"INTERVAL {max_silence}")
    session = F.session_window(ts, max_silence)
    return (
        events.groupBy(key, session)
        .agg(F.max(ts).alias("last_event_ts"))
        .select(key, "last_event_ts", (F.col("last_event_ts") + gap).alias("alert_ts"))
    )
