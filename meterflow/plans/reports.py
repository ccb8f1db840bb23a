"""Report jobs: data quality, consumption profiles, gaps and grids.

Reports over clean readings compute silver on the fly from the raw tables;
the layered jobs of :mod:`meterflow.plans.batch` store it instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import demand, layer_checks, profiles, quality, summaries, timeseries
from meterflow.operators.cleaning import valid_readings
from meterflow.plans import inputs
from meterflow.plans.incremental import table_exists
from meterflow.plans.layers import (
    Warehouse,
    broadcastable,
    clean_hourly,
    clean_silver,
    features_frame,
    read_features,
    read_hourly,
    read_silver,
    run_batch,
)
from meterflow.session import pin_utc, run_folder
from meterflow.sources import read_table, replace_table

SPAN_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SPAN_DAYS = 14
STALE_AS_OF = dt.datetime(2026, 3, 9, 12, tzinfo=dt.timezone.utc)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return inputs.readings(spark, tables_dir)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return clean_silver(inputs.readings(spark, tables_dir), inputs.sites(spark, tables_dir))


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_hourly(_readings(spark, tables_dir), inputs.sites(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations in readings and sites, written as the report table."""
    report = quality.quality_report(_readings(spark, tables_dir), inputs.sites(spark, tables_dir))
    path = run_folder(spark, "quality_report")
    replace_table(report.coalesce(1), path)
    return read_table(spark, path).select("rule", "checked", "violations")


def invalid_readings_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites sending invalid readings, with counts and share of their rows."""
    return quality.invalid_by_site(_readings(spark, tables_dir)).select(
        "site_id", "nb_rows", "nb_invalid", "invalid_share"
    )


def reject_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of raw readings failing validation per UTC reading date."""
    return quality.reject_rate_by_day(_readings(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats, repeated keys and conflicting keys per UTC reading date."""
    return quality.duplicate_report(_readings(spark, tables_dir))


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose site id matches no site row, summarised per site id."""
    return quality.orphan_readings(_readings(spark, tables_dir), inputs.sites(spark, tables_dir)).select(
        "site_id", "nb_rows", "first_ts", "last_ts"
    )


def duplicate_site_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site ids listed more than once, with their distinct attribute sets."""
    pin_utc(spark)
    return quality.duplicate_site_keys(inputs.sites(spark, tables_dir))


def dedup_rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where keeping the lowest and keeping the latest valid value differ."""
    return quality.dedup_rule_disagreement(_readings(spark, tables_dir)).select(
        "site_id", "reading_ts", "lowest_kw", "latest_kw", "nb_rows"
    )


def rows_per_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, reading range and arrival range per raw file of both batches."""
    cols = ["source_file", "reading_ts", "ingested_at"]
    both = _readings(spark, tables_dir).select(*cols).unionByName(
        inputs.late_readings(spark, tables_dir).select(*cols)
    )
    return quality.rows_per_source_file(both)


def heaviest_sites(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sites with the most raw readings and their share of all rows."""
    return quality.heaviest_keys(_readings(spark, tables_dir), "site_id", k)


def ingest_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay quantiles and late-row counts per UTC reading date."""
    return quality.ingest_delay_percentiles(_readings(spark, tables_dir))


def live_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour: live events, events later than the watermark, largest delay."""
    pin_utc(spark)
    return quality.live_lateness(inputs.live_readings(spark, tables_dir))


def approx_daily_active_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sites sending readings per UTC date."""
    return profiles.daily_active_sites(_readings(spark, tables_dir))


def approx_hourly_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of clean readings per type and hour."""
    return profiles.hourly_percentiles(_silver(spark, tables_dir))


def daily_site_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, peak and count of clean readings per site and attributes."""
    return profiles.daily_consumption(_silver(spark, tables_dir))


def region_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and hour: mean, peak, count and reporting sites."""
    return profiles.region_hourly_load(_silver(spark, tables_dir))


def add_load_summaries(silver: DataFrame, path: str) -> DataFrame:
    """Summarise the hours of silver that the table at ``path`` lacks and append them; returns the whole table.

    Summaries of other hours are not read again or rewritten. Remove those of an hour whose readings were corrected.
    """
    spark = silver.sparkSession
    if table_exists(spark, path):
        silver = summaries.rows_of_new_hours(silver, read_table(spark, path))
    summaries.hourly_summaries(silver).write.mode("append").parquet(path)
    return read_table(spark, path)


def region_load_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and high load and active sites per region, by day and over all days, from stored hourly summaries."""
    stored = add_load_summaries(_silver(spark, tables_dir), f"{run_folder(spark, 'load_summaries')}/region_hours")
    return summaries.load_distribution(stored)


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hourly load per site type, weekday and hour of day."""
    return profiles.weekday_hour_profile(features_frame(_hourly(spark, tables_dir)))


def peak_reading_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's highest kept reading and the earliest time it occurred."""
    kept = profiles.lowest_per_key(_readings(spark, tables_dir))
    return profiles.peak_per_site(kept).select("site_id", "peak_ts", "peak_consumption_kw")


def latest_reading_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's last kept reading and its last arrival of any row."""
    return profiles.latest_per_site(_readings(spark, tables_dir))


def top_sites_by_mean_load(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per region, the ``k`` sites with the highest mean clean load."""
    return profiles.top_sites_by_mean(_silver(spark, tables_dir), k)


def site_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct registered sites per site type and region."""
    pin_utc(spark)
    return profiles.site_mix(inputs.sites(spark, tables_dir))


def stale_sites(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = STALE_AS_OF,
    max_silence_hours: float = 3.0,
) -> DataFrame:
    """Registered sites silent for more than ``max_silence_hours`` at ``as_of``."""
    readings = _readings(spark, tables_dir)
    return profiles.stale_sites(readings, inputs.sites(spark, tables_dir), as_of, max_silence_hours)


def missing_hours_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: hours without a clean reading between its first and last hour.

    Whether an hour has a kept reading does not depend on which duplicate is
    kept, so the hours come straight from the valid rows.
    """
    valid = valid_readings(_readings(spark, tables_dir))
    return timeseries.hour_coverage(timeseries.observed_hours(valid))


def outage_periods(spark: SparkSession, tables_dir: str, min_hours: int = 2) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hours with no clean reading."""
    valid = valid_readings(_readings(spark, tables_dir))
    return timeseries.hour_gaps(timeseries.observed_hours(valid), "site_id", min_hours)


def site_time_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct registered site paired with every hour of the span."""
    pin_utc(spark)
    return timeseries.entity_time_grid(inputs.sites(spark, tables_dir), SPAN_START, SPAN_DAYS, 60)


def gap_filled_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site hourly figures on the complete grid from first to last hour."""
    valid = valid_readings(_readings(spark, tables_dir))
    return timeseries.gap_filled_hourly(timeseries.lowest_hourly_per_site(valid))


def clock_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lags and trailing mean in clock hours on the gap-filled grid."""
    grid = gap_filled_hourly(spark, tables_dir)
    return timeseries.clock_lag_features(grid).select(
        "site_id",
        "reading_hour",
        "avg_consumption_kw",
        "hour_of_day",
        "day_of_week",
        "lag_1h",
        "lag_24h",
        "rolling_avg_24h",
    )


def quality_code_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality codes of the late batch per UTC reading date: rows and share of the day."""
    pin_utc(spark)
    return quality.quality_code_mix(inputs.late_readings(spark, tables_dir))


def site_load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC date of clean readings: mean, peak, load factor and peak hour."""
    return profiles.load_factor(profiles.lowest_per_key(_readings(spark, tables_dir)))


def voltage_profile_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supply voltage of the late batch per region and UTC date, with rows lacking it."""
    pin_utc(spark)
    sites = inputs.sites(spark, tables_dir)
    return profiles.voltage_profile(inputs.late_readings(spark, tables_dir), sites, broadcastable(sites))


def region_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy and peak hour per region and UTC date, for purchasing and grid planning."""
    return demand.region_daily_demand(_hourly(spark, tables_dir))


def load_spikes(spark: SparkSession, tables_dir: str, factor: float = 5.0) -> DataFrame:
    """Valid readings far above the site's usual load at that hour: faults, theft or new machines."""
    return demand.load_spikes(profiles.lowest_per_key(_readings(spark, tables_dir)), factor)


def live_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly load per site in the live stream against the batch readings.

    Shows sites where the paths disagree or one is silent, over the hours that
    the live events span.
    """
    readings, live = _readings(spark, tables_dir), inputs.live_readings(spark, tables_dir)
    hour = F.unix_seconds(F.date_trunc("hour", "event_ts"))
    span = live.agg(F.min(hour).alias("first"), (F.max(hour) + 3600).alias("end")).first()
    covered = (F.col("reading_ts") >= F.timestamp_seconds(F.lit(span["first"]).cast("long"))) & (
        F.col("reading_ts") < F.timestamp_seconds(F.lit(span["end"]).cast("long"))
    )
    batch = timeseries.lowest_hourly_per_site(valid_readings(readings.where(covered)))
    return demand.reconcile_hours(demand.live_hours(live), batch)


def silver_gold_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily batch, check the tables it wrote, and store the report."""
    wh = Warehouse(run_folder(spark, "layer_checks"))
    sites = inputs.sites(spark, tables_dir)
    run_batch(_readings(spark, tables_dir), sites, wh)
    tables = [read(spark, wh) for read in (read_silver, read_hourly, read_features)]
    report = wh.path("layer_checks")
    replace_table(layer_checks.check_layers(*tables, sites), report)
    return read_table(spark, report)


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "quality_report",
    "invalid_readings_by_site",
    "reject_rate_by_day",
    "duplicate_report",
    "orphan_readings",
    "duplicate_site_keys",
    "dedup_rule_disagreement",
    "rows_per_source_file",
    "heaviest_sites",
    "ingest_delay_percentiles",
    "live_lateness_report",
    "approx_daily_active_sites",
    "approx_hourly_percentiles",
    "daily_site_consumption",
    "region_hourly_load",
    "region_load_distribution",
    "weekday_hour_profile",
    "peak_reading_per_site",
    "latest_reading_per_site",
    "top_sites_by_mean_load",
    "site_mix",
    "stale_sites",
    "missing_hours_per_site",
    "outage_periods",
    "site_time_grid",
    "gap_filled_hourly",
    "clock_lag_features",
    "quality_code_mix",
    "site_load_factor",
    "voltage_profile_by_region",
    "region_daily_demand",
    "load_spikes",
    "live_batch_reconciliation",
    "silver_gold_quality_check",
)
