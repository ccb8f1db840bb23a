"""The bronze, silver and gold layers, as frames and as table-writing stages.

Each stage reads only the tables the previous stage wrote, so a failed stage
can be rerun alone and a long lineage never builds up across stages. Every
stage replaces its tables, so rerunning it on the same input leaves the same
rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.cleaning import dedup_lowest, rejected_readings, valid_readings, with_date_parts
from meterflow.operators.enrichment import enrich, fits_broadcast
from meterflow.operators.merge import partition_filter
from meterflow.operators.timeseries import forecast_features, lowest_hourly_per_site, time_rollup
from meterflow.schemas import (
    BRONZE_COLUMNS,
    DATE_PARTS,
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    HOURLY_COLUMNS,
    HOURLY_SCHEMA,
    READING_KEY,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    SITE_SCHEMA,
)
from meterflow.sources import read_table, replace_table

# A site dimension up to this many rows is broadcast to every task (about
# 100 bytes a row); a larger one is joined by shuffle.
SITE_BROADCAST_MAX_ROWS = 1_000_000


def bronze_frame(readings: DataFrame) -> DataFrame:
    """Raw readings unchanged, plus the UTC date parts of ``reading_ts``."""
    return with_date_parts(readings).select(*BRONZE_COLUMNS)


def clean_frame(bronze: DataFrame) -> DataFrame:
    """Valid readings, one per (site_id, reading_ts), the lowest value winning."""
    return dedup_lowest(valid_readings(bronze))


def daily_clean_frame(bronze: DataFrame) -> DataFrame:
    """The rows of :func:`clean_frame`, in order of day, site and time over all tasks.

    A day thus lies in few tasks, which can write it as it is: the one shuffle
    finds repeated keys and lays out the day folders.
    """
    key = (*DATE_PARTS, *READING_KEY)
    return dedup_lowest(valid_readings(bronze).repartitionByRange(*key), key)


def silver_frame(bronze: DataFrame, sites: DataFrame, broadcast_sites: bool) -> DataFrame:
    """Validated, deduplicated readings with the four site attributes.

    A site dimension too large to broadcast is joined by shuffle. Adaptive
    execution may then split a hot site's partition even where a later step has
    to shuffle again for it.
    """
    if not broadcast_sites:
        bronze.sparkSession.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    return enrich(clean_frame(bronze), sites, "site_id", broadcast_sites).select(*SILVER_COLUMNS)


def rejected_frame(bronze: DataFrame) -> DataFrame:
    """Distinct bronze rows that fail validation."""
    return rejected_readings(bronze).select(*BRONZE_COLUMNS)


def hourly_frame(silver: DataFrame) -> DataFrame:
    """Per site, attributes and UTC hour: mean, peak and count of silver rows."""
    return time_rollup(silver).select(*HOURLY_COLUMNS)


def features_frame(hourly: DataFrame) -> DataFrame:
    """Hourly rows with calendar parts, row lags and the trailing mean."""
    return forecast_features(hourly).select(*FEATURE_COLUMNS)


def broadcastable(sites: DataFrame) -> bool:
    """Whether the site dimension is small enough to broadcast."""
    return fits_broadcast(sites, SITE_BROADCAST_MAX_ROWS)


def daily_silver(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean readings with all site attributes, laid out for writing into day folders."""
    if broadcastable(sites):
        return enrich(daily_clean_frame(bronze), sites, "site_id", broadcast=True)
    return enrich(clean_frame(bronze), sites, "site_id").hint("rebalance", *DATE_PARTS)


def clean_silver(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Silver rows computed straight from raw readings, without writing tables."""
    return silver_frame(bronze_frame(readings), sites, broadcastable(sites))


def clean_hourly(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """The hourly rows of :func:`clean_silver`, aggregated before the site join.

    The join meets one row per site and hour instead of every raw reading, so a
    hot site is no larger there than any other. A site listed n times with the
    same type and region still counts each reading n times.
    """
    listed = sites.groupBy("site_id", "site_type", "region").agg(F.count(F.lit(1)).alias("_listed"))
    joined = enrich(lowest_hourly_per_site(valid_readings(readings)), listed, "site_id", broadcastable(sites))
    times = F.coalesce("_listed", F.lit(1))
    return joined.withColumn("nb_readings", F.col("nb_readings") * times).select(*HOURLY_COLUMNS)


@dataclass(frozen=True)
class Warehouse:
    """Folders of the layered tables below one root."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def bronze(self) -> str:
        return self.path("bronze_smart_meters")

    @property
    def bronze_sites(self) -> str:
        return self.path("site_reference")

    @property
    def silver(self) -> str:
        return self.path("silver_smart_meters")

    @property
    def rejected(self) -> str:
        return self.path("silver_rejected")

    @property
    def hourly(self) -> str:
        return self.path("gold_consumption_hourly")

    @property
    def features(self) -> str:
        return self.path("gold_forecast_features")


def run_bronze_sites(sites: DataFrame, wh: Warehouse) -> None:
    """Copy the site dimension unchanged: no trimming, case folding or normalising."""
    replace_table(sites.select(*SITE_SCHEMA.fieldNames()), wh.bronze_sites)


def run_bronze_readings(readings: DataFrame, wh: Warehouse) -> None:
    """Land raw readings unchanged."""
    replace_table(bronze_frame(readings), wh.bronze)


def run_bronze(readings: DataFrame, sites: DataFrame, wh: Warehouse) -> None:
    """Land raw readings and the site dimension unchanged as bronze tables."""
    run_bronze_readings(readings, wh)
    run_bronze_sites(sites, wh)


def read_bronze(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_table(spark, wh.bronze).select(*BRONZE_COLUMNS)


def read_bronze_sites(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_table(spark, wh.bronze_sites, SITE_SCHEMA)


def run_rejected(spark: SparkSession, wh: Warehouse, bronze: DataFrame | None = None) -> None:
    """Write the table of rejected readings."""
    replace_table(rejected_frame(read_bronze(spark, wh) if bronze is None else bronze), wh.rejected)


def run_silver(spark: SparkSession, wh: Warehouse, bronze: DataFrame | None = None) -> None:
    """Write the rejected table and the silver table, partitioned by date, from all bronze rows or the given ones."""
    bronze = read_bronze(spark, wh) if bronze is None else bronze
    sites = read_bronze_sites(spark, wh)
    run_rejected(spark, wh, bronze)
    replace_table(daily_silver(bronze, sites).select(*SILVER_COLUMNS), wh.silver, DATE_PARTS)


def read_silver(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_table(spark, wh.silver, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def read_rejected(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_table(spark, wh.rejected).select(*BRONZE_COLUMNS)


def mark_empty_regions(df: DataFrame) -> DataFrame:
    """Gold rows as they are stored: ``empty_region`` marks those whose region is the empty string.

    A folder name cannot tell an empty region from a missing one.
    """
    return df.withColumn("empty_region", F.col("region") == "")


def write_gold(df: DataFrame, path: str, name: str | None = None) -> None:
    """Replace a gold table, partitioned by region, and with ``name`` register it.

    There are few regions, so each task writes its rows to all of them where they are.
    """
    replace_table(mark_empty_regions(df), path, ("region",), name=name)


def read_gold_folders(
    spark: SparkSession, path: str, schema: T.StructType, regions: Sequence[dict] | None = None
) -> DataFrame:
    """A gold table as stored, optionally only the given region folders."""
    stored = read_table(spark, path, T.StructType([*schema.fields, T.StructField("empty_region", T.BooleanType())]))
    return stored if regions is None else stored.where(partition_filter(regions, ["region"]))


def with_empty_regions(stored: DataFrame) -> DataFrame:
    """Stored gold rows with empty regions restored."""
    region = F.when(F.col("empty_region"), F.lit("")).otherwise(F.col("region"))
    return stored.withColumn("region", region).drop("empty_region")


def run_gold_hourly(spark: SparkSession, wh: Warehouse) -> None:
    """Write the hourly table, partitioned by region, from the silver table."""
    write_gold(hourly_frame(read_silver(spark, wh)), wh.hourly)


def read_hourly(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return with_empty_regions(read_gold_folders(spark, wh.hourly, HOURLY_SCHEMA)).select(*HOURLY_COLUMNS)


def run_gold_features(spark: SparkSession, wh: Warehouse) -> None:
    """Write the feature table, partitioned by region, from the hourly table."""
    write_gold(features_frame(read_hourly(spark, wh)), wh.features)


def read_features(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return with_empty_regions(read_gold_folders(spark, wh.features, FEATURE_SCHEMA)).select(*FEATURE_COLUMNS)


def run_batch(readings: DataFrame, sites: DataFrame, wh: Warehouse) -> None:
    """Bronze, then silver, then gold; a failing stage stops the run."""
    spark = readings.sparkSession
    run_bronze(readings, sites, wh)
    run_silver(spark, wh)
    run_gold_hourly(spark, wh)
    run_gold_features(spark, wh)

