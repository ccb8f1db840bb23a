"""Small mergeable summaries of load, from which any longer period can be reported.

Each holds a quantile sketch of the readings and a distinct-count sketch of the sites for one region and hour. Sketches
merge, unlike percentiles and distinct counts, so days and regions are reported without going back to readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import hour_bucket

#: Size of the quantile sketches: ranks are off by about 0.4 % at most.
QUANTILE_SIZE = 800
#: Distinct counts use 2**12 buckets and are off by about 1.6 %.
SITE_BITS = 12


def hourly_summaries(silver: DataFrame) -> DataFrame:
    """One row per region and UTC hour: ``nb_readings``, and the sketches ``load`` and ``sites``."""
    return silver.groupBy("region", hour_bucket().alias("reading_hour")).agg(
        F.count(F.lit(1)).alias("nb_readings"),
        F.kll_sketch_agg_double("consumption_kw", F.lit(QUANTILE_SIZE)).alias("load"),
        F.hll_sketch_agg("site_id", SITE_BITS).alias("sites"),
    )


def merge_summaries(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """The summaries of each group merged into one."""
    return summaries.groupBy(*keys).agg(
        F.sum("nb_readings").alias("nb_readings"),
        F.kll_merge_agg_double("load").alias("load"),
        F.hll_union_agg("sites").alias("sites"),
    )


def rows_of_new_hours(silver: DataFrame, summaries: DataFrame) -> DataFrame:
    """Silver rows of the hours that have no summary yet."""
    known = summaries.select("reading_hour").distinct()
    return silver.withColumn("reading_hour", hour_bucket()).join(known, "reading_hour", "left_anti")


def load_distribution(summaries: DataFrame) -> DataFrame:
    """Readings, active sites, median and 95th percentile per region and date, and per region over all dates (date NULL)."""
    days = merge_summaries(summaries, "region", F.to_date("reading_hour").alias("reading_date"))
    whole = merge_summaries(days, "region").withColumn("reading_date", F.lit(None).cast("date"))
    return days.unionByName(whole).select(
        "region",
        "reading_date",
        "nb_readings",
        F.hll_sketch_estimate("sites").alias("nb_sites"),
        F.kll_sketch_get_quantile_double("load", F.lit(0.5)).alias("p50_kw"),
        F.kll_sketch_get_quantile_double("load", F.lit(0.95)).alias("p95_kw"),
    )
