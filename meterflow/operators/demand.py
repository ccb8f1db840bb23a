"""Demand per region, unusual loads, and agreement of the live and batch paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import hour_bucket, valid_reading

# Bins per kW when looking for a median. They bound the rows of one window, and
# do not affect the result.
BINS_PER_KW = 20


def region_daily_demand(hourly: DataFrame) -> DataFrame:
    """Per region and UTC date: energy, the hour of highest load, and reporting sites.

    A region's load in an hour is the sum of its sites' means; kept for an hour,
    that many kW are as many kWh. The earliest hour wins a tie.
    """
    date = F.to_date("reading_hour").alias("reading_date")
    per_hour = hourly.groupBy("region", "reading_hour").agg(F.sum("avg_consumption_kw").alias("load"))
    peak = F.max(F.struct("load", (-F.unix_micros("reading_hour")).alias("before"), "reading_hour"))
    loads = per_hour.groupBy("region", date).agg(F.sum("load").alias("energy_kwh"), peak.alias("peak"))
    sites = hourly.groupBy(F.col("region").alias("_region"), date.alias("_date")).agg(
        F.count_distinct("site_id").alias("nb_sites")
    )
    same = F.col("region").eqNullSafe(F.col("_region")) & (F.col("reading_date") == F.col("_date"))
    return loads.join(sites, same).select(
        "region",
        "reading_date",
        "energy_kwh",
        F.col("peak.reading_hour").alias("peak_hour"),
        F.col("peak.load").alias("peak_load_kw"),
        "nb_sites",
    )


def usual_loads(kept: DataFrame) -> DataFrame:
    """Per site and hour of day, the exact median reading (the lower one of two).

    The bin that holds the median is found from counts per bin, and the median
    from the distinct values inside that bin. So no task holds all readings of a
    busy site.
    """
    group = ["site_id", "hour_of_day"]
    placed = kept.withColumn("bin", F.floor(F.col("consumption_kw") * BINS_PER_KW))
    up_to = Window.partitionBy(*group).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = (
        placed.groupBy(*group, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.sum("n").over(up_to) - F.col("n"))
        .withColumn("middle", F.ceil(F.sum("n").over(Window.partitionBy(*group)) / 2))
        .where((F.col("before") < F.col("middle")) & (F.col("middle") <= F.col("before") + F.col("n")))
        .select(*group, "bin", (F.col("middle") - F.col("before")).alias("place"))
    )
    values = placed.groupBy(*group, "bin", "consumption_kw").agg(F.count(F.lit(1)).alias("n"))
    below = Window.partitionBy(*group).orderBy("consumption_kw").rowsBetween(Window.unboundedPreceding, 0)
    return (
        values.join(bins, [*group, "bin"])
        .withColumn("reached", F.sum("n").over(below))
        .where(F.col("reached") >= F.col("place"))
        .groupBy(*group)
        .agg(F.min("consumption_kw").alias("usual_kw"))
    )


def load_spikes(kept: DataFrame, factor: float = 5.0) -> DataFrame:
    """Readings above ``factor`` times the site's usual load at that hour of day.

    ``kept`` has one valid reading per site and timestamp.
    """
    timed = kept.withColumn("hour_of_day", F.hour("reading_ts"))
    usual = usual_loads(timed).where(F.col("usual_kw") > 0)
    return (
        timed.join(usual, ["site_id", "hour_of_day"])
        .where(F.col("consumption_kw") > F.lit(factor) * F.col("usual_kw"))
        .select(
            "site_id", "reading_ts", "consumption_kw", "usual_kw",
            (F.col("consumption_kw") / F.col("usual_kw")).alias("ratio"),
        )
    )


def first_deliveries(live: DataFrame) -> DataFrame:
    """The valid events among those received first for their event id."""
    event = F.struct("site_id", "event_ts", "consumption_kw")
    first = live.groupBy("event_id").agg(F.min_by(event, "received_ts").alias("first"))
    return first.select("first.*").where(valid_reading())


def reconcile_hours(live: DataFrame, batch: DataFrame) -> DataFrame:
    """Per site and hour, mean load and readings of both paths, and their ratio.

    Both inputs hold one row per site and hour. They are stacked and grouped
    once, so an hour that only one path has keeps its row.
    """
    none = F.lit(None).cast("double")
    key = ["site_id", "reading_hour"]
    mean, count = F.col("avg_consumption_kw"), F.col("nb_readings")
    zero = F.lit(0).cast("long")
    stacked = live.select(
        *key, mean.alias("live_kw"), count.alias("nb_live"), none.alias("batch_kw"), zero.alias("nb_batch")
    ).union(batch.select(*key, none, zero, mean, count))
    hours = stacked.groupBy(*key).agg(*[F.max(c).alias(c) for c in ("live_kw", "nb_live", "batch_kw", "nb_batch")])
    return hours.withColumn("live_to_batch", F.when(F.col("batch_kw") != 0, F.col("live_kw") / F.col("batch_kw")))


def live_hours(live: DataFrame) -> DataFrame:
    """Hourly load of each site from its first deliveries."""
    return first_deliveries(live).groupBy("site_id", hour_bucket("event_ts").alias("reading_hour")).agg(
        F.avg("consumption_kw").alias("avg_consumption_kw"), F.count(F.lit(1)).alias("nb_readings")
    )
