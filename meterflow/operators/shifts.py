"""Lasting changes of a site's load, as new machines, vacancy or theft cause them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def relative_loads(hourly: DataFrame) -> DataFrame:
    """Each site's hourly load against its own mean and against that of its site type in the same hour.

    This takes out the daily and weekly course that sites of a type share. Sites whose rows carry several types
    or regions are left out, as are loads without a mean above 0 to compare with.
    """
    site = Window.partitionBy("site_id")
    pair = F.struct("site_type", "region")
    scaled = (
        hourly.withColumn("_mean", F.avg("avg_consumption_kw").over(site))
        .withColumn("_one", F.min(pair).over(site).eqNullSafe(F.max(pair).over(site)))
        .where(F.col("_one") & (F.col("_mean") > 0))
        .select(
            "site_id", "reading_hour", F.lower(F.trim("site_type")).alias("kind"),
            (F.col("avg_consumption_kw") / F.col("_mean")).alias("scaled"),
        )
    )
    usual = scaled.groupBy(F.col("reading_hour").alias("_hour"), F.col("kind").alias("_kind")).agg(
        F.avg("scaled").alias("usual")
    )
    same = (F.col("reading_hour") == F.col("_hour")) & F.col("kind").eqNullSafe(F.col("_kind"))
    return scaled.join(usual.where(F.col("usual") > 0), same).select(
        "site_id", "reading_hour", (F.col("scaled") / F.col("usual")).alias("relative")
    )


def load_level_shifts(hourly: DataFrame, factor: float = 1.5, min_hours: int = 48) -> DataFrame:
    """Per site, the hour that best parts its relative load into two levels, and whether they lie far apart.

    The best cut is where the cumulative sum of deviations from the mean is most extreme for the lengths of the two
    parts, which leaves the smallest squared deviations within them. Each part has at least ``min_hours`` rows, and
    its level is the median, so single spikes shift neither. ``is_shift`` marks levels that differ by more than
    ``factor``.
    """
    site = Window.partitionBy("site_id")
    earlier = site.orderBy("reading_hour").rowsBetween(Window.unboundedPreceding, -1)
    before, n = F.col("before"), F.col("n")
    placed = (
        relative_loads(hourly)
        .withColumns(
            {
                "before": F.count(F.lit(1)).over(earlier),
                "sum_before": F.sum("relative").over(earlier),
                "n": F.count(F.lit(1)).over(site),
                "mean": F.avg("relative").over(site),
            }
        )
        .where(n >= 2 * min_hours)
    )
    drift = F.col("sum_before") - before * F.col("mean")
    allowed = (before >= min_hours) & (n - before >= min_hours)
    gain = F.when(allowed, F.struct((drift * drift / (before * (n - before))).alias("gain"), (-before).alias("place")))
    levels = (
        placed.withColumn("cut", -F.max(gain).over(site)["place"])
        .groupBy("site_id")
        .agg(
            F.min(F.when(before >= F.col("cut"), F.col("reading_hour"))).alias("shift_hour"),
            F.median(F.when(before < F.col("cut"), F.col("relative"))).alias("level_before"),
            F.median(F.when(before >= F.col("cut"), F.col("relative"))).alias("level_after"),
        )
    )
    high, low = (f("level_before", "level_after") for f in (F.greatest, F.least))
    return levels.withColumn("is_shift", high > F.lit(factor) * low)
