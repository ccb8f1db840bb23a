"""Hourly rollups, lag and trailing features, time grids and gaps.

Per-site windows are ordered by hour. A site has one row per hour it reported,
so a window partition is bounded by the length of the time span, not by how
often the site reports: even the busiest meter has at most 24 rows a day here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions import calendar_parts, hour_bucket



def _hour() -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(1))


def time_rollup(
    df: DataFrame,
    keys: Sequence[str] = ("site_id", "site_type", "region"),
    ts: str = "reading_ts",
    value: str = "consumption_kw",
    unit: str = "hour",
    bucket: str = "reading_hour",
) -> DataFrame:
    """Mean, peak and count of ``value`` per key and time bucket.

    ``avg_consumption_kw`` is the unweighted mean, ``peak_consumption_kw`` the
    maximum and ``nb_readings`` the row count. Buckets without rows give no row,
    and NULL keys form groups of their own. Spark aggregates each task's rows
    before the shuffle, so only one partial row per key and bucket moves.
    """
    return (
        df.groupBy(*keys, F.date_trunc(unit, F.col(ts)).alias(bucket))
        .agg(
            F.avg(value).alias("avg_consumption_kw"),
            F.max(value).alias("peak_consumption_kw"),
            F.count(F.lit(1)).alias("nb_readings"),
        )
    )


def with_calendar_features(df: DataFrame, ts: str = "reading_hour") -> DataFrame:
    """Add ``hour_of_day`` (0-23) and ``day_of_week`` (1 = Sunday to 7 = Saturday)."""
    return df.withColumns(calendar_parts(ts))


def row_window(
    partition: Sequence[str] = ("site_id",),
    order: Sequence[str | Column] = ("reading_hour",),
):
    """The per-site, hour-ordered window shared by every lag and trailing mean."""
    return Window.partitionBy(*partition).orderBy(*order)


def with_row_lags(
    df: DataFrame,
    window,
    value: str = "avg_consumption_kw",
    offsets: Sequence[int] = (1, 24),
    prefix: str = "lag_",
    suffix: str = "h",
) -> DataFrame:
    """Add ``value`` from 1 and 24 rows earlier; NULL when there is no such row.

    These count rows, not hours: a missing hour shifts them. Use
    :func:`clock_lag_features` for lags in clock hours.
    """
    return df.withColumns({f"{prefix}{n}{suffix}": F.lag(value, n).over(window) for n in offsets})


def with_trailing_mean(
    df: DataFrame,
    window,
    value: str = "avg_consumption_kw",
    rows: int = 24,
    name: str = "rolling_avg_24h",
) -> DataFrame:
    """Add the mean of up to ``rows`` earlier rows, excluding the current one.

    NULL on a site's first row; shorter frames are allowed; not weighted.
    """
    return df.withColumn(name, F.avg(value).over(window.rowsBetween(-rows, -1)))


def _site_rows():
    """A site's hourly rows in order; those of one hour by site type, then region, NULL first."""
    attributes = [F.col(c).asc_nulls_first() for c in ("site_type", "region")]
    return row_window(("site_id",), (F.col("reading_hour").asc(), *attributes))


def forecast_features(hourly: DataFrame) -> DataFrame:
    """Calendar parts, 1- and 24-row lags and the 24-row trailing mean per site.

    All three window columns share one specification, so Spark sorts each site
    once. A site listed with two attribute sets has two rows in an hour; they are
    ordered by ``site_type`` then ``region`` (NULL first) so reruns agree.
    """
    w = _site_rows()
    out = with_calendar_features(hourly)
    out = with_row_lags(out, w)
    return with_trailing_mean(out, w)


def changed_features(hourly: DataFrame, changed: DataFrame, rows: int = 24) -> DataFrame:
    """The rows of :func:`forecast_features` that can differ after the ``changed`` (site_id, reading_hour).

    A row looks back at most ``rows`` rows. So a changed hour reaches itself and as many rows after
    it, and overlapping reaches merge into one interval. Features are computed on these intervals
    and the ``rows`` rows before each, from which they take their lags. An hour is returned with all its rows.
    """
    w = _site_rows()
    # Joined by site, like the windows below, so that one shuffle serves them all.
    marks = changed.groupBy("site_id").agg(F.collect_set("reading_hour").alias("_hours"))
    marked = hourly.join(marks, "site_id").withColumn("_changed", F.array_contains("_hours", F.col("reading_hour")))
    reached = F.coalesce(F.max("_changed").over(w.rowsBetween(-rows, 0)), F.lit(False))
    needed = (
        marked.drop("_hours")
        .withColumn("_reached", reached)
        .withColumn("_reached", F.max("_reached").over(Window.partitionBy("site_id", "reading_hour")))
        .withColumn("_needed", F.max("_reached").over(w.rowsBetween(0, rows)))
        .where("_needed")
    )
    return forecast_features(needed).where("_reached").drop("_changed", "_reached", "_needed")


def time_spine(
    spark: SparkSession,
    start: dt.datetime,
    days: int = 14,
    step_minutes: int = 60,
    name: str = "reading_hour",
) -> DataFrame:
    """Timestamps ``start + i * step`` for ``i`` in ``[0, days * 1440 // step)``."""
    n = days * (1440 // step_minutes)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(step_minutes))
    return spark.range(n).select((F.lit(start) + step * F.col("id")).alias(name))


def entity_time_grid(
    entities: DataFrame,
    start: dt.datetime,
    days: int = 14,
    step_minutes: int = 60,
    key: str = "site_id",
    name: str = "reading_hour",
) -> DataFrame:
    """Every distinct entity paired with every timestamp of :func:`time_spine`.

    Each entity row expands in place to its timestamps, so no join or shuffle
    beyond the distinct is needed and the work grows linearly with entities.
    """
    n = days * (1440 // step_minutes)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(step_minutes))
    first = F.lit(start)
    last = first + step * F.lit(n - 1)
    return entities.select(key).distinct().select(
        key, F.explode(F.sequence(first, last, step)).alias(name)
    )


def land_site_grid(
    entities: DataFrame,
    value: Column,
    root: str,
    start: dt.datetime,
    days: int = 14,
    step_minutes: int = 15,
    key: str = "site_id",
) -> None:
    """Append one reading per entity and grid time into ``year=/month=/day=`` folders.

    ``value`` is the caller's expression for ``consumption_kw``; it may use the
    entity's columns (such as ``base_load_kw``) and ``reading_ts``. Entity
    columns other than the key are not written. The grid expands each entity
    row in place, so the work is spread over the entities' partitions.
    """
    from meterflow.functions import date_parts
    from meterflow.sources.tables import append_partitioned

    n = days * (1440 // step_minutes)
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(step_minutes))
    first = F.lit(start)
    times = F.sequence(first, first + step * F.lit(n - 1), step)
    grid = entities.withColumn("reading_ts", F.explode(times))
    readings = grid.select(key, "reading_ts", value.cast("double").alias("consumption_kw"))
    append_partitioned(readings.withColumns(date_parts("reading_ts")), root, ("year", "month", "day"))


def observed_hours(readings: DataFrame, key: str = "site_id", ts: str = "reading_ts") -> DataFrame:
    """Distinct (key, hour) pairs that have at least one reading."""
    return readings.select(key, hour_bucket(ts).alias("reading_hour")).distinct()


def hourly_per_site(
    readings: DataFrame, key: str = "site_id", ts: str = "reading_ts", value: str = "consumption_kw"
) -> DataFrame:
    """Mean, peak and count per (site, hour), with no site attributes."""
    return time_rollup(readings, (key,), ts, value)


def lowest_hourly_per_site(
    valid: DataFrame, key: str = "site_id", ts: str = "reading_ts", value: str = "consumption_kw"
) -> DataFrame:
    """Per (site, hour): mean, peak and count of the lowest value of each timestamp.

    Raw rows are first reduced per task to the lowest value of each site and
    timestamp and shuffled by both, so a hot hour is spread over its
    timestamps. The rollup then moves one partial row per task, site and hour.
    """
    hour = hour_bucket(ts).alias("reading_hour")
    kept = valid.select(key, hour, ts, value).groupBy(key, "reading_hour", ts).agg(F.min(value).alias(value))
    return kept.groupBy(key, "reading_hour").agg(
        F.avg(value).alias("avg_consumption_kw"),
        F.max(value).alias("peak_consumption_kw"),
        F.count(F.lit(1)).alias("nb_readings"),
    )


def gap_filled_hourly(hourly: DataFrame, key: str = "site_id") -> DataFrame:
    """Hourly rows on each site's complete grid, from its first to its last hour.

    Hours without readings appear with NULL mean and peak and a count of 0. The
    grid comes from each site's own bounds, expanded in place, and is joined to
    the hourly rows on (site, hour).
    """
    bounds = hourly.groupBy(key).agg(
        F.min("reading_hour").alias("_first"), F.max("reading_hour").alias("_last")
    )
    grid = bounds.select(key, F.explode(F.sequence("_first", "_last", _hour())).alias("reading_hour"))
    return grid.join(hourly, [key, "reading_hour"], "left").select(
        key,
        "reading_hour",
        "avg_consumption_kw",
        "peak_consumption_kw",
        F.coalesce("nb_readings", F.lit(0)).cast("bigint").alias("nb_readings"),
    )


def clock_lag_features(grid: DataFrame, key: str = "site_id") -> DataFrame:
    """Lags and trailing mean in clock hours, on a gap-filled hourly grid.

    On a complete grid one row is one hour, so ``lag_1h`` and ``lag_24h`` are the
    means exactly 1 and 24 hours earlier (NULL for an empty hour or before the
    first), and the trailing mean covers the 24 hours before the row, ignoring
    empty hours.
    """
    w = row_window((key,), ("reading_hour",))
    out = with_calendar_features(grid)
    out = with_row_lags(out, w)
    return with_trailing_mean(out, w)


def hour_gaps(hours: DataFrame, key: str = "site_id", min_hours: int = 1) -> DataFrame:
    """Maximal runs of at least ``min_hours`` empty hours between observed hours.

    ``hours`` holds distinct (key, reading_hour). A run lies between two
    consecutive observed hours; ``gap_start`` is its first empty hour and
    ``gap_end`` the next observed hour.
    """
    w = Window.partitionBy(key).orderBy("reading_hour")
    nxt = F.lead("reading_hour").over(w)
    step_hours = (F.unix_seconds(F.col("_next")) - F.unix_seconds(F.col("reading_hour"))) / 3600
    return (
        hours.withColumn("_next", nxt)
        .where(F.col("_next").isNotNull())
        .withColumn("gap_hours", (step_hours - 1).cast("bigint"))
        .where(F.col("gap_hours") >= F.lit(max(1, min_hours)))
        .select(
            key,
            (F.col("reading_hour") + _hour()).alias("gap_start"),
            F.col("_next").alias("gap_end"),
            "gap_hours",
        )
    )


def hour_coverage(hours: DataFrame, key: str = "site_id") -> DataFrame:
    """Per site: first and last hour, hours expected between them and hours seen."""
    span = (F.unix_seconds(F.col("last_hour")) - F.unix_seconds(F.col("first_hour"))) / 3600
    return (
        hours.groupBy(key)
        .agg(
            F.min("reading_hour").alias("first_hour"),
            F.max("reading_hour").alias("last_hour"),
            F.count(F.lit(1)).alias("observed_hours"),
        )
        .withColumn("expected_hours", (span + 1).cast("bigint"))
        .withColumn("missing_hours", F.col("expected_hours") - F.col("observed_hours"))
        .select(key, "first_hour", "last_hour", "expected_hours", "observed_hours", "missing_hours")
    )
