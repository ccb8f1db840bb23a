"""Stored layers keep what their columns say, and reruns leave the same tables."""

import tempfile

from meterflow.operators.layer_checks import check_layers
from meterflow.plans.layers import (
    Warehouse,
    clean_hourly,
    read_features,
    read_hourly,
    read_silver,
    run_batch,
)
from meterflow.session import pin_utc
from tests.rows import as_set, readings, sites, ts

REGIONS = [("A", "01"), ("B", ""), ("C", None), ("D", "02")]


def _stored(spark):
    pin_utc(spark)
    wh = Warehouse(tempfile.mkdtemp(prefix="meterflow-layers-"))
    raw = readings(spark, [(s, ts(2, h), 1.0 + h, ts(3), "f") for s, _ in REGIONS for h in range(3)])
    dims = sites(spark, [(s, "home", r, 1.0, None) for s, r in REGIONS])
    run_batch(raw, dims, wh)
    return wh, raw, dims


def _regions(df):
    return {(r["site_id"], r["region"]) for r in df.select("site_id", "region").collect()}


def test_running_the_batch_again_changes_nothing(spark):
    wh, raw, dims = _stored(spark)
    before = [as_set(read(spark, wh)) for read in (read_silver, read_hourly, read_features)]
    run_batch(raw, dims, wh)
    assert [as_set(read(spark, wh)) for read in (read_silver, read_hourly, read_features)] == before


def test_hours_aggregated_before_the_join_equal_the_stored_ones(spark):
    wh, raw, dims = _stored(spark)
    assert as_set(clean_hourly(raw, dims)) == as_set(read_hourly(spark, wh))
    twice = dims.union(dims.where("site_id = 'A'"))
    assert {r["nb_readings"] for r in clean_hourly(raw, twice).where("site_id = 'A'").collect()} == {2}


def test_layer_checks_find_broken_tables(spark):
    wh, _, dims = _stored(spark)
    silver, hourly, features = read_silver(spark, wh), read_hourly(spark, wh), read_features(spark, wh)
    found = check_layers(silver.union(silver.limit(1)), hourly, features.where("site_id <> 'C'"), dims.where("site_id <> 'D'"))
    assert {r["rule"]: (r["checked"], r["violations"]) for r in found.collect()} == {
        "silver_in_range": (13, 0),
        "silver_unique_key": (13, 1),
        "silver_known_site": (13, 3),
        "hourly_matches_silver": (12, 1),
        "hourly_unique_site_hour": (12, 0),
        "features_match_hourly": (12, 3),
    }
