"""The input tables, each read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.schemas import EVOLVED_READING_SCHEMA, LIVE_SCHEMA, READING_SCHEMA, SITE_SCHEMA
from meterflow.sources import scan_file, table_path

READINGS = "meter_readings"
LATE_READINGS = "late_readings"
SITES = "site_reference"
LIVE = "live_readings"


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings as landed: repeats, NULLs and odd site ids included."""
    return scan_file(spark, table_path(tables_dir, READINGS), READING_SCHEMA)


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The later batch of readings, with voltage and quality code."""
    return scan_file(spark, table_path(tables_dir, LATE_READINGS), EVOLVED_READING_SCHEMA)


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site dimension, one row per registered meter (keys may repeat)."""
    return scan_file(spark, table_path(tables_dir, SITES), SITE_SCHEMA)


def live_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live meter events, in arrival order."""
    return scan_file(spark, table_path(tables_dir, LIVE), LIVE_SCHEMA)
