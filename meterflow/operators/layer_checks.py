"""Rules that stored silver and gold tables must meet before anyone uses them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import invalid_reading
from meterflow.schemas import HOURLY_KEYS, READING_KEY


def _rule(name: str, counts: DataFrame) -> DataFrame:
    zero = F.lit(0)
    return counts.select(
        F.lit(name).alias("rule"),
        F.coalesce("checked", zero).cast("long").alias("checked"),
        F.coalesce("violations", zero).cast("long").alias("violations"),
    )


def _faults(df: DataFrame, fault: F.Column) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("checked"), F.count_if(fault).alias("violations"))


def _repeats(df: DataFrame, keys) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.sum("n").alias("checked"), F.sum(F.col("n") - 1).alias("violations"))


def _paired(left: DataFrame, right: DataFrame) -> DataFrame:
    """Groups of ``left`` with its summed count and that of ``right`` (NULL: absent).

    Rows of both sides are stacked before they are grouped, so they move only once.
    """
    none = F.lit(None).cast("long")
    stacked = left.select(*HOURLY_KEYS, F.col("n").alias("here"), none.alias("there")).union(
        right.select(*HOURLY_KEYS, none, F.col("n"))
    )
    both = stacked.groupBy(*HOURLY_KEYS).agg(F.sum("here").alias("here"), F.max("there").alias("there"))
    return both.where(F.col("here").isNotNull())


def check_layers(silver: DataFrame, hourly: DataFrame, features: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per rule: what was checked and how much of it is at fault.

    Silver readings must be in range, unique and of known sites. Hourly rows must
    count exactly the silver rows of their hour and be unique per site and hour,
    and each needs its feature row.
    """
    listed = sites.select("site_id").distinct().withColumn("known", F.lit(True))
    per_site = silver.groupBy("site_id").agg(F.count(F.lit(1)).alias("n")).join(listed, "site_id", "left")
    unknown = per_site.agg(
        F.sum("n").alias("checked"), F.sum(F.when(F.col("known").isNull(), F.col("n"))).alias("violations")
    )
    one = F.lit(1).cast("long").alias("n")
    hour = F.date_trunc("hour", "reading_ts").alias("reading_hour")
    silver_hours = silver.select("site_id", "site_type", "region", hour, one)
    counted = hourly.select(*HOURLY_KEYS, F.col("nb_readings").alias("n"))
    featured = features.select(*HOURLY_KEYS, one)
    rules = {
        "silver_in_range": _faults(silver, invalid_reading()),
        "silver_unique_key": _repeats(silver, READING_KEY),
        "silver_known_site": unknown,
        "hourly_matches_silver": _faults(_paired(silver_hours, counted), ~F.col("here").eqNullSafe(F.col("there"))),
        "hourly_unique_site_hour": _repeats(hourly, ("site_id", "reading_hour")),
        "features_match_hourly": _faults(_paired(counted, featured), F.col("there").isNull()),
    }
    return reduce(DataFrame.union, [_rule(name, counts) for name, counts in rules.items()])
