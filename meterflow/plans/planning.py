"""Jobs for billing, purchasing and site care: estimated and forecast loads, level shifts and the site master."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import estimates, shifts
from meterflow.operators import site_master as master
from meterflow.operators.cleaning import valid_readings
from meterflow.operators.timeseries import lowest_hourly_per_site
from meterflow.plans import inputs
from meterflow.plans.layers import clean_hourly
from meterflow.plans.reports import gap_filled_hourly
from meterflow.session import pin_utc, run_folder
from meterflow.sources import read_table, replace_table

FORECAST_DAY = dt.datetime(2026, 3, 13, tzinfo=dt.timezone.utc)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    replace_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def estimated_hourly_load(spark: SparkSession, tables_dir: str, max_line_hours: int = 3) -> DataFrame:
    """Every site's load in every hour, for billing; missing hours are estimated and marked."""
    return estimates.estimated_hourly_load(gap_filled_hourly(spark, tables_dir), max_line_hours)


def day_ahead_forecast(spark: SparkSession, tables_dir: str, forecast_day: dt.datetime = FORECAST_DAY) -> DataFrame:
    """Every site's expected load in each hour of a day, learned from earlier days and written as a table."""
    pin_utc(spark)
    hourly = lowest_hourly_per_site(valid_readings(inputs.readings(spark, tables_dir)))
    return _written(estimates.day_ahead_forecast(hourly, forecast_day), "day_ahead_forecast")


def load_level_shifts(spark: SparkSession, tables_dir: str, factor: float = 1.5) -> DataFrame:
    """Per site, where its load most likely moved to another level, and whether it moved far."""
    pin_utc(spark)
    hourly = clean_hourly(inputs.readings(spark, tables_dir), inputs.sites(spark, tables_dir))
    return shifts.load_level_shifts(hourly, factor)


def site_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site table with one row per site and uniform spelling, written as a table."""
    pin_utc(spark)
    return _written(master.site_master(inputs.sites(spark, tables_dir)), "site_master")


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = ("estimated_hourly_load", "day_ahead_forecast", "load_level_shifts", "site_master")
