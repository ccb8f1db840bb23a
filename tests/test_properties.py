"""Properties over the real tables: partitioning-independence and no look-ahead."""

import datetime as dt

from pyspark.sql import functions as F

from meterflow.plans import inputs
from meterflow.plans.layers import clean_silver, features_frame, hourly_frame
from meterflow.session import pin_utc
from tests.rows import as_set, assert_close_rows


def _features(spark, readings, sites):
    return features_frame(hourly_frame(clean_silver(readings, sites)))


def test_features_do_not_depend_on_partitioning(spark, odd):
    pin_utc(spark)
    readings, sites = inputs.readings(spark, odd), inputs.sites(spark, odd)
    one = _features(spark, readings.coalesce(1), sites)
    many = _features(spark, readings.repartition(13, "source_file"), sites.repartition(3))
    assert_close_rows(as_set(one), as_set(many))


def test_features_ignore_later_rows(spark, sf001):
    pin_utc(spark)
    readings, sites = inputs.readings(spark, sf001), inputs.sites(spark, sf001)
    cut = dt.datetime(2026, 3, 9, 7, tzinfo=dt.timezone.utc)
    full = _features(spark, readings, sites).where(F.col("reading_hour") < F.lit(cut))
    early = _features(spark, readings.where(F.col("reading_ts") < F.lit(cut)), sites)
    assert_close_rows(as_set(full), as_set(early))
    assert early.count() > 100
