"""Approximate figures stay within their allowed error of exact ones."""

import pytest

from meterflow.plans import reports
from tests.compare import duckdb_rows

CLEAN = """WITH clean AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS kw FROM meter_readings
    WHERE NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500 GROUP BY ALL
)"""


def _around(value, *shares):
    """Exact quantiles one hundredth of the rows below and above each share."""
    return ", ".join(f"quantile_disc({value}, [{s} - 0.01, least({s} + 0.01, 1)])" for s in shares)


def _assert_between(got, bounds):
    assert all(low <= value <= high for value, (low, high) in zip(got, bounds, strict=True)), (got, bounds)


def test_daily_active_sites(spark, sf001):
    sql = "SELECT CAST(reading_ts AS DATE), count(DISTINCT site_id) FROM meter_readings GROUP BY ALL"
    exact = {tuple(r.values())[0]: tuple(r.values())[1] for r in duckdb_rows(sf001, sql).to_pylist()}
    got = {r["reading_date"]: r["active_sites"] for r in reports.approx_daily_active_sites(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(got[day] == pytest.approx(n, rel=0.03) for day, n in exact.items())


def test_hourly_percentiles(spark, sf001):
    sql = f"""{CLEAN} SELECT site_type, hour(reading_ts), count(*), {_around("kw", 0.5, 0.95)}
    FROM clean c LEFT JOIN site_reference s ON c.site_id = s.site_id GROUP BY ALL"""
    exact = {r[:2]: r[2:] for r in (tuple(r.values()) for r in duckdb_rows(sf001, sql).to_pylist())}
    rows = reports.approx_hourly_percentiles(spark, sf001).collect()
    assert {(r["site_type"], r["hour_of_day"]) for r in rows} == exact.keys()
    for r in rows:
        n, *bounds = exact[r["site_type"], r["hour_of_day"]]
        assert r["nb_readings"] == n
        _assert_between((r["p50"], r["p95"]), bounds)


def test_ingest_delay_percentiles(spark, sf001):
    sql = f"""WITH d AS (
        SELECT CAST(reading_ts AS DATE) AS day, (epoch_us(ingested_at) - epoch_us(reading_ts)) / 1e6 AS s
        FROM meter_readings
    ) SELECT day, count(*), count(*) FILTER (s > 3600), {_around("s", 0.5, 0.95, 0.99)} FROM d GROUP BY day"""
    exact = {r[0]: r[1:] for r in (tuple(r.values()) for r in duckdb_rows(sf001, sql).to_pylist())}
    rows = reports.ingest_delay_percentiles(spark, sf001).collect()
    assert {r["reading_date"] for r in rows} == exact.keys()
    for r in rows:
        n, late, *bounds = exact[r["reading_date"]]
        assert (r["nb_rows"], r["late_rows"]) == (n, late)
        _assert_between((r["p50_s"], r["p95_s"], r["p99_s"]), bounds)
