import datetime as dt

from pyspark.sql import functions as F

from meterflow.operators.timeseries import (
    clock_lag_features,
    entity_time_grid,
    forecast_features,
    gap_filled_hourly,
    hour_coverage,
    hour_gaps,
    hourly_per_site,
    observed_hours,
    time_rollup,
    time_spine,
)
from tests.rows import UTC, as_set, readings, ts


def _hourly(spark, means):
    rows = [("S", "residential", "north", ts(2, h) if h < 24 else ts(3, h - 24), float(m), float(m), 1) for h, m in means]
    return spark.createDataFrame(
        rows,
        "site_id string, site_type string, region string, reading_hour timestamp, "
        "avg_consumption_kw double, peak_consumption_kw double, nb_readings bigint",
    )


def test_hour_edge(spark):
    df = readings(
        spark,
        [("S", ts(2, 0, 0), 2.0, ts(2), "f"), ("S", ts(2, 0, 45), 4.0, ts(2), "f"), ("S", ts(2, 1, 0), 9.0, ts(2), "f")],
    )
    got = as_set(time_rollup(df, ("site_id",)), "reading_hour", "avg_consumption_kw", "peak_consumption_kw", "nb_readings")
    assert [(r[1], r[2], r[3]) for r in got] == [(3.0, 4.0, 2), (9.0, 9.0, 1)]


def test_row_lags_count_rows_not_hours(spark):
    out = forecast_features(_hourly(spark, [(0, 1), (1, 2), (3, 4)]))
    got = as_set(out, "reading_hour", "lag_1h", "rolling_avg_24h")
    assert [(r[1], r[2]) for r in got] == [(None, None), (1.0, 1.0), (2.0, 1.5)]


def test_full_frame_gives_two_complete_rows(spark):
    out = forecast_features(_hourly(spark, [(h, h + 1) for h in range(26)]))
    complete = out.where(F.col("lag_24h").isNotNull()).orderBy("reading_hour")
    got = [(r["lag_24h"], r["rolling_avg_24h"]) for r in complete.collect()]
    assert got == [(1.0, 12.5), (2.0, 13.5)]


def test_sunday_is_day_one(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 4, tzinfo=UTC),)], "reading_hour timestamp")
    from meterflow.operators.timeseries import with_calendar_features

    assert with_calendar_features(df).first()["day_of_week"] == 1


def test_time_spine_and_site_grid(spark):
    spine = time_spine(spark, ts(2), days=2, step_minutes=15)
    assert spine.count() == 192
    sites = spark.createDataFrame([("A",), ("A",), ("B",)], "site_id string")
    grid = entity_time_grid(sites, ts(2), days=14, step_minutes=60)
    assert grid.count() == 2 * 336
    first, last = grid.agg(F.min("reading_hour"), F.max("reading_hour")).first()
    assert (first, last) == (dt.datetime(2026, 3, 2, 0), dt.datetime(2026, 3, 15, 23))


def _sparse(spark):
    rows = [("S", ts(2, h, 10), float(h + 1), ts(3), "f") for h in (0, 1, 4, 5, 9)]
    rows += [("S", ts(2, 0, 40), 3.0, ts(3), "f")]
    return readings(spark, rows)


def test_gap_filled_grid_and_clock_lags(spark):
    grid = gap_filled_hourly(hourly_per_site(_sparse(spark)))
    rows = grid.orderBy("reading_hour").collect()
    assert [r["nb_readings"] for r in rows] == [2, 1, 0, 0, 1, 1, 0, 0, 0, 1]
    lags = clock_lag_features(grid).orderBy("reading_hour").collect()
    assert lags[1]["lag_1h"] == 2.0
    assert lags[2]["lag_1h"] == 2.0 and lags[3]["lag_1h"] is None
    assert lags[4]["lag_1h"] is None and lags[5]["lag_1h"] == 5.0
    assert lags[4]["rolling_avg_24h"] == (2.0 + 2.0) / 2
    assert lags[0]["rolling_avg_24h"] is None


def test_gaps_and_coverage(spark):
    hours = observed_hours(_sparse(spark))
    gaps = as_set(hour_gaps(hours, "site_id", 2), "gap_start", "gap_end", "gap_hours")
    assert [g[2] for g in gaps] == [2, 3]
    cov = hour_coverage(hours).first()
    assert (cov["expected_hours"], cov["observed_hours"], cov["missing_hours"]) == (10, 5, 5)
