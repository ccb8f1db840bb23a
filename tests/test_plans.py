"""Physical plans: pushed filters, pruned partitions and columns, broadcasts, no Python."""

import datetime as dt

from meterflow.operators import profiles
from meterflow.operators.cleaning import valid_readings
from meterflow.plans import inputs
from meterflow.plans.layers import clean_silver, features_frame, hourly_frame
from meterflow.session import pin_utc
from tests.plans import plan_text


def test_validity_filter_reaches_the_scan(spark, sf001):
    text = plan_text(valid_readings(inputs.readings(spark, sf001)))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(consumption_kw)" in pushed and "LessThan(consumption_kw,500.0)" in pushed


def test_silver_broadcasts_the_checked_dimension_and_runs_no_python(spark, sf001):
    pin_utc(spark)
    silver = clean_silver(inputs.readings(spark, sf001), inputs.sites(spark, sf001))
    features = features_frame(hourly_frame(silver))
    features.collect()
    text = plan_text(features)
    assert "isFinalPlan=true" in text
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "[codegen id" in text


def test_report_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(profiles.daily_active_sites(inputs.readings(spark, sf001)))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "site_id" in schema and "reading_ts" in schema and "source_file" not in schema


def test_top_k_per_region_limits_before_the_shuffle(spark, sf001):
    pin_utc(spark)
    silver = clean_silver(inputs.readings(spark, sf001), inputs.sites(spark, sf001))
    text = plan_text(profiles.top_sites_by_mean(silver, 5))
    assert "WindowGroupLimit" in text
