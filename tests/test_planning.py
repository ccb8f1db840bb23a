"""Estimated and forecast loads, level shifts, the site master and silence alerts, on small invented rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow.operators.cleaning import valid_readings
from meterflow.operators.estimates import day_ahead_forecast, estimated_hourly_load
from meterflow.operators.shifts import load_level_shifts
from meterflow.operators.site_master import site_master
from meterflow.operators.timeseries import gap_filled_hourly, lowest_hourly_per_site
from meterflow.plans import inputs, planning
from meterflow.plans.live import landed_events, run_silence_alerts
from meterflow.schemas import LIVE_SCHEMA
from tests.rows import UTC, as_set, sites, ts

HOURLY = "site_id string, site_type string, region string, reading_hour timestamp, avg_consumption_kw double, nb_readings long"


def _hourly(spark, loads):
    """``loads`` maps a site to its load per hour since 2 March, a Monday; None is a missing hour."""
    start = ts(2)
    rows = [
        (s, "residential", "north", start + dt.timedelta(hours=h), float(kw), 1)
        for s, values in loads.items() for h, kw in enumerate(values) if kw is not None
    ]
    return spark.createDataFrame(rows, HOURLY)


def test_short_gaps_lie_on_a_line_and_long_ones_take_the_usual_load(spark):
    day = list(range(24))
    second = [10, None, None, 40, *range(4, 8), None, None, None, None, *range(12, 24)]
    grid = gap_filled_hourly(_hourly(spark, {"A": day + second, "B": [1, None, None, None, None, 6]})
                             .withColumn("peak_consumption_kw", F.lit(0.0)))
    found = {(r.site_id, r.reading_hour.astimezone(UTC)): r for r in estimated_hourly_load(grid).collect()}
    assert len(found) == 54
    estimated = {k: round(r.load_kw, 9) for k, r in found.items() if r.quality_code == "EST"}
    assert estimated == {
        ("A", ts(3, 1)): 20.0, ("A", ts(3, 2)): 30.0,
        **{("A", ts(3, h)): float(h) for h in range(8, 12)},
        **{("B", ts(2, h)): 1.0 + h for h in range(1, 5)},
    }


def test_lasting_shifts_are_found_and_spikes_are_not(spark):
    wave = [3 + (h % 24) / 12 for h in range(240)]
    flat = {f"S{i}": wave for i in range(20)}
    shifted = [v * (1 if h < 100 else 3) for h, v in enumerate(wave)]
    spiky = [v * (40 if h == 77 else 1) for h, v in enumerate(wave)]
    found = {r.site_id: r for r in load_level_shifts(_hourly(spark, {**flat, "UP": shifted, "SPIKE": spiky, "NEW": wave[:95]})).collect()}
    assert {s for s, r in found.items() if r.is_shift} == {"UP"}
    assert found["UP"].shift_hour.astimezone(UTC) == ts(2) + dt.timedelta(hours=100)
    assert "NEW" not in found and len(found) == 22


def test_site_master_keeps_the_latest_version_and_is_stable(spark):
    rows = [
        (" a1 ", "Residential ", "côte", 1.0, ts(1)), ("A1", "residential", "côte", 1.0, ts(1)),
        ("A1", "commercial", None, None, ts(2)), ("A1", "industrial", "x", 9.0, None), ("B", " ", "", None, None),
    ]
    once = site_master(sites(spark, rows))
    assert [(r.site_id, r.site_type, r.region, r.nb_versions) for r in once.orderBy("site_id").collect()] == [
        ("A1", "commercial", None, 3), ("B", None, None, 1),
    ]
    again = site_master(once.drop("nb_versions"))
    assert as_set(again.drop("nb_versions")) == as_set(once.drop("nb_versions"))
    assert {r.nb_versions for r in again.collect()} == {1}


def test_forecast_beats_the_day_before_and_ignores_later_readings(spark, odd):
    hourly = lowest_hourly_per_site(valid_readings(inputs.readings(spark, odd)))
    day = planning.FORECAST_DAY
    full = day_ahead_forecast(hourly, day)
    before = day_ahead_forecast(hourly.where(F.col("reading_hour") < F.lit(day)), day)
    key = ["site_id", "reading_hour"]
    forecasts = {tuple(r[:2]): r[2] for r in full.select(*key, "forecast_kw").collect()}
    assert {tuple(r[:2]): r[2] for r in before.select(*key, "forecast_kw").collect()} == pytest.approx(forecasts)
    earlier = hourly.select("site_id", (F.col("reading_hour") + F.expr("INTERVAL 1 DAY")).alias("reading_hour"),
                            F.col("avg_consumption_kw").alias("repeated"))
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_kw")))
    own, naive = full.join(earlier, key).agg(error("forecast_kw"), error("repeated")).first()
    assert own < naive and min(forecasts.values()) >= 0


def test_each_silence_gives_one_alert_also_after_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="meterflow-silence-", dir="/tmp")
    hour, tick = dt.timedelta(hours=2), dt.timedelta(microseconds=1000)
    exact, over = ts(2, 1) + hour, ts(2, 1) + 2 * hour + tick  # the first breaks the silence, the second is too late
    end = over + hour + dt.timedelta(minutes=10)  # the silence after ``over`` is certain at just this moment
    batches = [[("A", ts(2, 1)), ("A", exact), ("A", exact)], [("A", over), ("B", over + tick)], [("C", end)]]
    names = LIVE_SCHEMA.fieldNames()
    for i, batch in enumerate(batches):
        rows = [{**dict.fromkeys(names), "site_id": s, "event_ts": t, "received_ts": t, "event_id": i} for s, t in batch]
        spark.createDataFrame([tuple(r[n] for n in names) for r in rows], LIVE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        alerts = run_silence_alerts(spark, landed_events(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/checkpoint")
    found = sorted((r.site_id, r.last_event_ts.astimezone(UTC), r.alert_ts.astimezone(UTC)) for r in alerts.collect())
    assert found == [("A", exact, exact + hour), ("A", over, over + hour)]
