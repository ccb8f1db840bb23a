import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.operators.cleaning import (
    dedup_latest,
    dedup_lowest,
    rejected_readings,
    valid_readings,
    with_date_parts,
)
from tests.rows import as_set, readings, ts


def test_bounds_of_the_valid_range(spark):
    values = [0.0, 499.99, 500.0, -0.01, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(f"S{i}", v) for i, v in enumerate(values)], "site_id string, consumption_kw double")
    assert as_set(valid_readings(df), "site_id") == [("S0",), ("S1",)]
    assert valid_readings(df).count() + rejected_readings(df).count() == len(values)


def test_identical_rejects_collapse_to_one(spark):
    rows = [("A", ts(2), None, ts(2, 1), "f1")] * 2 + [("A", ts(2), None, ts(2, 2), "f2")]
    assert rejected_readings(readings(spark, rows)).count() == 2


def test_validate_then_deduplicate(spark):
    rows = [
        ("A", ts(2), -1.0, ts(2, 1), "f1"),
        ("A", ts(2), 5.0, ts(2, 2), "f2"),
        ("A", ts(2), 6.0, ts(2, 3), "f3"),
    ]
    df = readings(spark, rows)
    kept = dedup_lowest(valid_readings(df))
    assert as_set(kept, "consumption_kw") == [(5.0,)]
    assert as_set(rejected_readings(df), "consumption_kw") == [(-1.0,)]


def test_lowest_and_latest_rules_pick_different_rows(spark):
    rows = [("A", ts(1, month=1), 5.0, ts(1, 1, month=1), "f1"), ("A", ts(1, month=1), 6.0, ts(1, 2, month=1), "f2")]
    df = readings(spark, rows)
    assert as_set(dedup_lowest(df), "consumption_kw") == [(5.0,)]
    assert as_set(dedup_latest(df), "consumption_kw") == [(6.0,)]


def test_ties_on_the_value_go_to_the_earliest_arrival(spark):
    rows = [("A", ts(2), 5.0, ts(2, 3), "f3"), ("A", ts(2), 5.0, ts(2, 1), "f1"), ("A", ts(2), 5.0, ts(2, 2), "f2")]
    assert as_set(dedup_lowest(readings(spark, rows)), "source_file") == [("f1",)]


def test_date_parts_are_utc(spark):
    df = with_date_parts(readings(spark, [("A", ts(31, 23, 59, month=12, year=2026), 1.0, ts(1, year=2027), "f")]))
    assert as_set(df, "year", "month", "day") == [(2026, 12, 31)]


values = st.one_of(
    st.none(),
    st.sampled_from([float("nan"), float("inf"), -0.0, 0.0, 500.0, 499.999]),
    st.floats(min_value=-10, max_value=1000, allow_nan=False),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", " a"]), st.integers(0, 3), values), min_size=1, max_size=30))
def test_valid_and_invalid_rows_partition_the_input(spark, rows):
    data = [(s, ts(2, h), v, ts(3), "f") for s, h, v in rows]
    df = readings(spark, data)
    ok = valid_readings(df).count()
    bad = df.where(~F.coalesce((F.col("consumption_kw") >= 0) & (F.col("consumption_kw") < 500) & ~F.isnan("consumption_kw"), F.lit(False))).count()
    assert ok + bad == len(data)
    expect_ok = sum(1 for _, _, v in rows if v is not None and not math.isnan(v) and 0 <= v < 500)
    assert ok == expect_ok


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 2), st.integers(0, 5)), min_size=1, max_size=25))
def test_dedup_is_idempotent_and_keeps_one_row_per_key(spark, rows):
    data = [(s, ts(2, h), float(v), ts(3, v), f"f{v}") for s, h, v in rows]
    once = dedup_lowest(readings(spark, data))
    twice = dedup_lowest(once)
    assert as_set(once) == as_set(twice)
    assert once.count() == len({(s, h) for s, h, _ in rows})
    assert as_set(once.repartition(3)) == as_set(dedup_lowest(readings(spark, data).repartition(5)))
