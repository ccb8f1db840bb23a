import tempfile

import pytest
from hypothesis import strategies as st

from meterflow.operators.cleaning import with_date_parts
from meterflow.operators.merge import change_summary, latest_valid_updates, replace_hours
from meterflow.operators.timeseries import changed_features
from meterflow.plans.layers import features_frame, hourly_frame, silver_frame
from meterflow.schemas import EVOLVED_READING_SCHEMA
from tests.rows import UTC, as_set, assert_close_rows, readings, sites, ts


def _late(spark, rows):
    return spark.createDataFrame(rows, EVOLVED_READING_SCHEMA)


def _sites(spark):
    return sites(spark, [("A", "residential", "north", 1.0, None), ("B", "commercial", None, 2.0, None)])


def _target(spark):
    rows = [
        ("A", ts(2, 0), 1.0, ts(2, 1), "f1"),
        ("A", ts(2, 1), 2.0, ts(2, 2), "f1"),
        ("B", ts(3, 0), 3.0, ts(3, 1), "f2"),
        ("Z", ts(4, 0), 4.0, ts(4, 1), "f3"),
    ]
    return silver_frame(with_date_parts(readings(spark, rows)), _sites(spark), True)


def _updates(spark):
    return _late(
        spark,
        [
            ("A", ts(2, 1), 9.0, ts(20, 1), "g1", 230.0, "EST"),
            ("A", ts(2, 1), 8.0, ts(20, 2), "g2", 231.0, "REPL"),
            ("B", ts(3, 5), 5.0, ts(20, 1), "g1", None, None),
            ("B", ts(3, 0), -1.0, ts(20, 3), "g3", None, "OK"),
        ],
    )


def test_latest_valid_update_wins_and_invalid_updates_change_nothing(spark):
    got = as_set(latest_valid_updates(_updates(spark)), "site_id", "reading_ts", "consumption_kw")
    assert [(g[0], g[2]) for g in got] == [("A", 8.0), ("B", 5.0)]


def test_change_summary_counts_keys_once(spark):
    before = _target(spark).unionByName(_target(spark))
    summary = {r["reading_date"].day: tuple(r[1:]) for r in change_summary(before, latest_valid_updates(_updates(spark))).collect()}
    assert summary == {2: (1, 0, 1), 3: (0, 1, 1), 4: (0, 0, 1)}


@pytest.mark.parametrize(
    "hours, changed, two_types",
    [
        (set(range(0, 130, 2)), {7, 9, 90}, False),
        (set(range(130)) - {30, 31, 60}, {0, 31, 129}, True),
        (set(range(20)), {150}, False),
    ],
)
def test_changed_features_equal_a_full_rebuild_and_reach_24_rows(spark, hours, changed, two_types):
    """Site A has two rows an hour if ``two_types``, site B never changes."""
    kinds = ["residential", None] if two_types else ["residential"]
    at = lambda h: ts(2 + h // 24, h % 24)
    schema = "site_id string, site_type string, region string, reading_hour timestamp, avg_consumption_kw double, peak_consumption_kw double, nb_readings long"
    rows = lambda present, extra: spark.createDataFrame(
        [("A", k, "north", at(h), float(h % 7 + (extra if h in changed else 0)), 9.0, 1) for h in present for k in kinds]
        + [("B", "commercial", None, at(h), 1.0, 2.0, 1) for h in range(5)],
        schema,
    )
    old, merged = features_frame(rows(hours, 0)), rows(hours | changed, 50)
    new = changed_features(merged, spark.createDataFrame([("A", at(h)) for h in changed], "site_id string, reading_hour timestamp"))
    assert_close_rows(as_set(replace_hours(old, new.select(*old.columns))), as_set(features_frame(merged)))
    order = sorted(hours | changed)
    reach = 24 // len(kinds)
    near = {at(h) for i, h in enumerate(order) if changed & set(order[max(0, i - reach) : i + 1])}
    assert {r.reading_hour.astimezone(UTC) for r in new.collect()} == near


keys = st.tuples(st.sampled_from(["A", "B", "Z"]), st.integers(0, 3))
