"""Loads that nobody measured: missing hours estimated for billing, and the coming day forecast for planning.

Both work on hourly rows of single sites, so a task holds no more of a site than its hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = 24
#: Weights of a new hour in a site's level and in its load at that hour of day, on workdays and weekends.
LEVEL_WEIGHT, SEASON_WEIGHT = 0.02, 0.2


def _weekend(hour: str) -> Column:
    return F.dayofweek(hour).isin(1, 7)


def estimated_hourly_load(grid: DataFrame, max_line_hours: int = 3) -> DataFrame:
    """A load for every hour of each site's complete hourly ``grid``.

    Measured hours keep their mean, with quality code ``OK``. Missing ones get an estimate from measured hours of the
    same site, with code ``EST``. Runs of up to ``max_line_hours`` lie on the straight line between the measured hours
    around them. Longer ones take the site's mean at that hour of day on workdays or on weekends, and the line if
    there is none.
    """
    site = Window.partitionBy("site_id").orderBy("reading_hour")
    alike = Window.partitionBy("site_id", F.hour("reading_hour"), _weekend("reading_hour"))
    seconds, load = F.unix_seconds("reading_hour"), F.col("avg_consumption_kw")
    measured = F.when(F.col("nb_readings") > 0, F.struct(seconds.alias("at"), load.alias("kw")))
    around = grid.withColumns(
        {
            "_before": F.last(measured, ignorenulls=True).over(site.rowsBetween(Window.unboundedPreceding, 0)),
            "_after": F.first(measured, ignorenulls=True).over(site.rowsBetween(0, Window.unboundedFollowing)),
            "_usual": F.avg("avg_consumption_kw").over(alike),
        }
    )
    span = F.col("_after.at") - F.col("_before.at")
    line = F.col("_before.kw") + (F.col("_after.kw") - F.col("_before.kw")) * (seconds - F.col("_before.at")) / span
    estimate = F.when(span <= 3600 * (max_line_hours + 1), line).otherwise(F.coalesce("_usual", line))
    known = F.col("nb_readings") > 0
    return around.select(
        "site_id",
        "reading_hour",
        F.when(known, load).otherwise(estimate).alias("load_kw"),
        F.when(known, "OK").otherwise("EST").alias("quality_code"),
    )


def _smoothed(rows: Column) -> Column:
    """Level and daily seasons after folding a site's hours, oldest first.

    Weights start as those of a plain mean and settle at the given ones, so the first hours do not dominate.
    """
    slots = F.array_repeat(F.lit(0.0), 2 * HOURS)

    def step(state: Column, row: Column) -> Column:
        n = state["n"] + 1
        season = F.element_at(state["season"], row["slot"])
        seen = F.element_at(state["seen"], row["slot"]) + 1
        level = state["level"] + F.greatest(F.lit(LEVEL_WEIGHT), 1 / n) * (row["kw"] - season - state["level"])
        change = F.greatest(F.lit(SEASON_WEIGHT), 1 / seen) * (row["kw"] - level - season)

        def put(values: Column, value: Column) -> Column:
            return F.transform(values, lambda v, i: F.when(i + 1 == row["slot"], value).otherwise(v))

        return F.struct(
            n.alias("n"),
            level.alias("level"),
            put(state["season"], season + change).alias("season"),
            put(state["seen"], seen).alias("seen"),
        )

    start = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("level"), slots.alias("season"), slots.alias("seen"))
    return F.aggregate(rows, start, step)


def day_ahead_forecast(hourly: DataFrame, day: dt.datetime, min_hours: int = 48) -> DataFrame:
    """The expected load of every site in each hour of ``day``, next to what was measured.

    Learned from the ``hourly`` rows before that day alone, by exponential smoothing of a level and of the
    deviation from it at each hour of day, apart for workdays and weekends. An hour of the day that one kind of
    day lacks takes the other kind's deviation. Sites with fewer than ``min_hours`` earlier rows are left out.
    """
    start = F.lit(day)
    slot = F.hour("reading_hour") + 1 + F.when(_weekend("reading_hour"), HOURS).otherwise(0)
    row = F.struct("reading_hour", slot.alias("slot"), F.col("avg_consumption_kw").alias("kw"))
    learned = (
        hourly.where(F.col("reading_hour") < start)
        .groupBy("site_id")
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .where(F.size("rows") >= min_hours)
        .select("site_id", _smoothed(F.col("rows")).alias("state"))
    )
    hours = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda h: start + F.make_dt_interval(F.lit(0), h))
    coming = learned.select("site_id", "state", F.explode(hours).alias("reading_hour"))
    other = F.when(slot > HOURS, slot - HOURS).otherwise(slot + HOURS)
    own_seen = F.element_at("state.seen", slot) > 0
    season = F.when(own_seen, F.element_at("state.season", slot)).otherwise(F.element_at("state.season", other))
    forecast = coming.select(
        "site_id", "reading_hour", F.greatest(F.lit(0.0), F.col("state.level") + season).alias("forecast_kw")
    )
    measured = hourly.where((F.col("reading_hour") >= start) & (F.col("reading_hour") < start + F.make_dt_interval(F.lit(1))))
    actual = measured.select("site_id", "reading_hour", F.col("avg_consumption_kw").alias("actual_kw"))
    return forecast.join(actual, ["site_id", "reading_hour"], "left")
