"""Mergeable load summaries against exact figures."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterflow.plans import reports
from meterflow.plans.layers import clean_silver
from tests.rows import readings, sites, ts


def _exact(silver):
    groups = {}
    for r in silver.select("region", F.to_date("reading_ts").alias("day"), "site_id", "consumption_kw").collect():
        for date in (r.day, None):
            groups.setdefault((r.region, date), []).append((r.consumption_kw, r.site_id))
    return groups


def _assert_close(rows, groups):
    assert {(r.region, r.reading_date) for r in rows} == groups.keys() and len(rows) == len(groups)
    for r in rows:
        own = groups[r.region, r.reading_date]
        values, n_sites = sorted(v for v, _ in own), len({s for _, s in own})
        assert r.nb_readings == len(values)
        assert abs(r.nb_sites - n_sites) <= max(1, 0.05 * n_sites)
        for value, share in ((r.p50_kw, 0.5), (r.p95_kw, 0.95)):
            first, last = bisect_left(values, value) + 1, bisect_right(values, value)
            slack, wanted = 0.02 * len(values) + 1, share * len(values)
            assert first <= last and first <= wanted + slack and last >= wanted - slack


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_figures_are_within_their_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = reports.region_load_distribution(spark, folder).collect()
    silver = clean_silver(reports.inputs.readings(spark, folder), reports.inputs.sites(spark, folder))
    _assert_close(rows, _exact(silver))


def test_new_hours_leave_other_summaries_unchanged(spark, tmp_path):
    site_rows = sites(spark, [("A", "residential", "north", 1.0, None)])
    first = [("A", ts(2, 1, m), float(m), ts(3), "f") for m in range(60)]
    later = [("A", ts(2, 2, m), 100.0 + m, ts(3), "f") for m in range(40)]
    path = f"{tmp_path}/summaries"
    reports.add_load_summaries(clean_silver(readings(spark, first), site_rows), path)
    files = {p: p.stat().st_mtime_ns for p in Path(path).rglob("part-*")}
    stored = reports.add_load_summaries(clean_silver(readings(spark, first + later), site_rows), path)
    assert files.items() <= {p: p.stat().st_mtime_ns for p in Path(path).rglob("part-*")}.items()
    assert sorted(r.nb_readings for r in stored.collect()) == [40, 60]
    whole = reports.summaries.load_distribution(stored).where("reading_date is null").first()
    assert (whole.nb_readings, whole.nb_sites, whole.p50_kw) == (100, 1, 49.0)
