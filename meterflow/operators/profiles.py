"""Consumption summaries: per day, region, weekday and hour, peaks, recency, ranks.

Per-site summaries aggregate partially in every task before the shuffle, so a
site that sends a large share of all readings still reaches the final
aggregation as one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import hour_bucket, valid_reading
from meterflow.schemas import READING_KEY


def daily_consumption(silver: DataFrame, keys=("site_id", "site_type", "region")) -> DataFrame:
    """Per key and UTC date: unweighted mean, peak and count of readings."""
    return silver.groupBy(*keys, F.to_date("reading_ts").alias("reading_date")).agg(
        F.avg("consumption_kw").alias("avg_consumption_kw"),
        F.max("consumption_kw").alias("peak_consumption_kw"),
        F.count(F.lit(1)).alias("nb_readings"),
    )


def region_hourly_load(silver: DataFrame) -> DataFrame:
    """Per region and UTC hour: mean, peak, readings and distinct reporting sites."""
    return silver.groupBy("region", hour_bucket("reading_ts").alias("reading_hour")).agg(
        F.avg("consumption_kw").alias("avg_consumption_kw"),
        F.max("consumption_kw").alias("peak_consumption_kw"),
        F.count(F.lit(1)).alias("nb_readings"),
        F.count_distinct("site_id").alias("nb_sites"),
    )


def weekday_hour_profile(features: DataFrame) -> DataFrame:
    """Mean hourly load per site type, weekday and hour; each site-hour weighs one."""
    return features.groupBy("site_type", "day_of_week", "hour_of_day").agg(
        F.avg("avg_consumption_kw").alias("mean_kw"),
        F.count(F.lit(1)).alias("nb_site_hours"),
    )


def lowest_per_key(readings: DataFrame) -> DataFrame:
    """The lowest valid value per (site_id, reading_ts), as an aggregate.

    Equal to the value kept by :func:`meterflow.operators.cleaning.dedup_lowest`
    when only the value matters, but cheaper: a partial hash aggregate instead
    of a sort.
    """
    return (
        readings.where(valid_reading())
        .groupBy(*READING_KEY)
        .agg(F.min("consumption_kw").alias("consumption_kw"))
    )


def peak_per_site(kept: DataFrame) -> DataFrame:
    """Per site: its greatest kept value and the earliest time it occurred."""
    order = F.struct(F.col("consumption_kw"), -F.unix_micros("reading_ts"))
    return kept.groupBy("site_id").agg(
        F.max_by("reading_ts", order).alias("peak_ts"),
        F.max("consumption_kw").alias("peak_consumption_kw"),
    )


def latest_per_site(readings: DataFrame) -> DataFrame:
    """Per site with a valid reading: last valid time, value kept there, last arrival.

    The value kept at the last valid time is the lowest valid value at that time,
    so one aggregation over the raw rows gives all three columns.
    """
    ok = valid_reading()
    ts = F.when(ok, F.col("reading_ts"))
    order = F.when(ok, F.struct(F.col("reading_ts"), -F.col("consumption_kw")))
    return (
        readings.groupBy("site_id")
        .agg(
            F.max(ts).alias("last_reading_ts"),
            F.max_by(F.col("consumption_kw"), order).alias("last_kw"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("last_reading_ts").isNotNull())
    )


def top_sites_by_mean(silver: DataFrame, k: int = 5, group: str = "region") -> DataFrame:
    """Per group, the ``k`` sites with the highest mean value (ties: smaller id).

    The rank filter becomes a per-task group limit before the shuffle, so a
    group holding many sites sends only ``k`` rows per task.
    """
    means = silver.groupBy(group, "site_id").agg(F.avg("consumption_kw").alias("mean_kw"))
    w = Window.partitionBy(group).orderBy(F.desc("mean_kw"), F.asc("site_id"))
    return (
        means.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(group, "rank", "site_id", "mean_kw")
    )


def site_mix(sites: DataFrame) -> DataFrame:
    """Distinct registered sites per site type and region, exact strings."""
    return sites.groupBy("site_type", "region").agg(F.count_distinct("site_id").alias("nb_sites"))


def daily_active_sites(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct site ids per UTC date (HyperLogLog++, ``rsd`` error)."""
    return readings.groupBy(F.to_date("reading_ts").alias("reading_date")).agg(
        F.approx_count_distinct("site_id", rsd).alias("active_sites")
    )


def hourly_percentiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per site type and UTC hour of day: count, approximate median and 95th percentile."""
    q = F.percentile_approx("consumption_kw", [0.5, 0.95], accuracy)
    return (
        silver.groupBy("site_type", F.hour("reading_ts").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("nb_readings"), q.alias("_q"))
        .select(
            "site_type", "hour_of_day", "nb_readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
        )
    )


def stale_sites(
    readings: DataFrame,
    sites: DataFrame,
    as_of: dt.datetime,
    max_silence_hours: float = 3.0,
) -> DataFrame:
    """Registered sites whose last valid reading known at ``as_of`` is too old.

    Known readings arrived and were taken no later than ``as_of``. A site with
    no known valid reading is stale with NULL silence.
    """
    moment = F.lit(as_of).cast("timestamp")
    known = readings.where(
        (F.col("ingested_at") <= moment) & (F.col("reading_ts") <= moment) & valid_reading()
    )
    last = known.groupBy("site_id").agg(F.max("reading_ts").alias("last_valid_ts"))
    silent = (F.unix_micros(moment) - F.unix_micros(F.col("last_valid_ts"))) / F.lit(3_600_000_000.0)
    return (
        sites.select("site_id")
        .distinct()
        .join(last, "site_id", "left")
        .withColumn("silent_hours", silent)
        .where(F.col("last_valid_ts").isNull() | (F.col("silent_hours") > F.lit(float(max_silence_hours))))
        .select("site_id", "last_valid_ts", "silent_hours")
    )


def load_factor(silver: DataFrame) -> DataFrame:
    """Per site and UTC date: mean over peak load, and the first hour reaching the peak.

    A load factor near 1 means a flat profile; near 0, a spiky one. Days whose
    peak is 0 have a NULL factor.
    """
    day = F.to_date("reading_ts").alias("reading_date")
    peak_order = F.struct(F.col("consumption_kw"), -F.unix_micros("reading_ts"))
    return (
        silver.groupBy("site_id", day)
        .agg(
            F.avg("consumption_kw").alias("avg_consumption_kw"),
            F.max("consumption_kw").alias("peak_consumption_kw"),
            F.max_by(hour_bucket("reading_ts"), peak_order).alias("peak_hour"),
        )
        .withColumn(
            "load_factor",
            F.when(F.col("peak_consumption_kw") > 0, F.col("avg_consumption_kw") / F.col("peak_consumption_kw")),
        )
        .select("site_id", "reading_date", "avg_consumption_kw", "peak_consumption_kw", "load_factor", "peak_hour")
    )


def voltage_profile(readings: DataFrame, sites: DataFrame, broadcast_sites: bool) -> DataFrame:
    """Per region and UTC date: rows, rows without voltage, mean, lowest and highest voltage.

    Readings are counted per site and day before the join, so the join sees one
    row per site and day; a site listed in several regions counts in each.
    """
    per_site = readings.groupBy("site_id", F.to_date("reading_ts").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("voltage_v").isNull()).alias("_missing"),
        F.sum("voltage_v").alias("_sum"),
        F.count("voltage_v").alias("_n"),
        F.min("voltage_v").alias("_min"),
        F.max("voltage_v").alias("_max"),
    )
    regions = sites.select("site_id", "region")
    side = F.broadcast(regions) if broadcast_sites else regions
    joined = per_site.join(side, "site_id", "left")
    return joined.groupBy("region", "reading_date").agg(
        F.sum("_rows").cast("bigint").alias("nb_rows"),
        F.sum("_missing").cast("bigint").alias("nb_without_voltage"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_voltage_v"),
        F.min("_min").alias("min_voltage_v"),
        F.max("_max").alias("max_voltage_v"),
    )
