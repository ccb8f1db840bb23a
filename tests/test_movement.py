"""Readings are moved between tasks no more often than a step needs."""

import tempfile
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq

from meterflow.operators.cleaning import with_date_parts
from meterflow.operators.layer_checks import check_layers
from meterflow.operators.merge import merge_rows
from meterflow.plans import live
from meterflow.plans.layers import daily_silver, features_frame, hourly_frame
from meterflow.schemas import DATE_PARTS, READING_KEY
from meterflow.sources import overwrite_partitions, read_table, replace_table, tables
from meterflow.sources.tables import (
    OPEN_FILES_KEY,
    SCAN_BYTES,
    SCAN_BYTES_KEY,
    SHUFFLE_BYTES,
    SHUFFLE_BYTES_KEY,
    SHUFFLE_PARTS,
    SHUFFLE_PARTS_KEY,
)
from meterflow.streaming.sinks import ROCKSDB_PROVIDER
from tests.plans import plan_text
from tests.rows import as_set, readings, sites, ts

ROWS = [
    ("A", ts(2, 1), 2.0, ts(3), "f"),
    ("A", ts(2, 1), 1.0, ts(3), "f"),
    ("B", ts(3, 5), 4.0, ts(3), "g"),
    (None, ts(2, 1), 5.0, ts(3), "f"),
]


def _moves(df) -> int:
    text = plan_text(df)
    return text.count("Arguments: hashpartitioning(") + text.count("Arguments: rangepartitioning(")


def test_silver_is_laid_out_by_the_shuffle_that_finds_repeats(spark):
    silver = daily_silver(with_date_parts(readings(spark, ROWS)), sites(spark, [("A", "home", "north", 1.0, None)]))
    assert _moves(silver) == 1
    assert as_set(silver, "site_id", "consumption_kw", "region") == [(None, 5.0, None), ("A", 1.0, "north"), ("B", 4.0, None)]


def test_merging_moves_rows_once_and_null_keys_replace_nothing(spark):
    target = with_date_parts(readings(spark, ROWS))
    updates = with_date_parts(readings(spark, [("A", ts(2, 1), 9.0, ts(4), "h"), (None, ts(2, 1), 8.0, ts(4), "h")]))
    merged = merge_rows(target, updates, (*DATE_PARTS, *READING_KEY), in_key_order=True)
    assert _moves(merged) == 1
    assert as_set(merged, "site_id", "consumption_kw") == [(None, 5.0), (None, 8.0), ("A", 9.0), ("B", 4.0)]


def test_rows_of_several_folders_are_written_side_by_side(spark):
    path, before = tempfile.mkdtemp(prefix="meterflow-order-"), spark.conf.get(OPEN_FILES_KEY)
    rows = spark.range(6).selectExpr("id", "id % 2 AS part").coalesce(1)
    replace_table(rows, f"{path}/t", ("part",))
    assert as_set(read_table(spark, f"{path}/t"), "id", "part") == [(i, i % 2) for i in range(6)]
    assert spark.conf.get(OPEN_FILES_KEY) == before


def test_replayed_history_keeps_its_windows_on_disk(spark, monkeypatch):
    key, providers = "spark.sql.streaming.stateStore.providerClass", []
    before = spark.conf.get(key, None)
    monkeypatch.setattr(live, "run_to_table", lambda s, _, stream: providers.append(s.conf.get(key)) or stream)
    path = tempfile.mkdtemp(prefix="meterflow-replay-")
    readings(spark, ROWS).write.parquet(f"{path}/meter_readings.parquet")
    live.replay_minute_means(spark, path)
    assert providers == [ROCKSDB_PROVIDER] and spark.conf.get(key, None) == before


def test_tables_are_stored_compactly(spark):
    path = tempfile.mkdtemp(prefix="meterflow-codec-")
    replace_table(readings(spark, ROWS).coalesce(1), f"{path}/t")
    (file,) = Path(path, "t").glob("*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
    assert read_table(spark, f"{path}/t").count() == len(ROWS)


def test_tables_are_written_from_short_scans(spark, monkeypatch):
    before, limits, writer = spark.conf.get(SCAN_BYTES_KEY), [], MagicMock()
    writer.mode().option().save = lambda _: limits.append(spark.conf.get(SCAN_BYTES_KEY))
    monkeypatch.setattr(tables, "_writer", lambda *_: writer)
    rows = spark.range(1)
    try:
        for own_limit in ("128MB", "16m"):
            spark.conf.set(SCAN_BYTES_KEY, own_limit)
            replace_table(rows, "/made-up")
            overwrite_partitions(rows, "/made-up", ("id",))
            assert spark.conf.get(SCAN_BYTES_KEY) == own_limit
    finally:
        spark.conf.set(SCAN_BYTES_KEY, before)
    assert limits == [str(SCAN_BYTES)] * 2 + [str(16 * 1024 * 1024)] * 2


def test_tasks_that_write_tables_sort_few_rows(spark, monkeypatch):
    keys, seen, writer = (SHUFFLE_BYTES_KEY, SHUFFLE_PARTS_KEY), [], MagicMock()
    before = [spark.conf.get(k, None) for k in keys]
    writer.mode().option().save = lambda _: seen.append([spark.conf.get(k) for k in keys])
    monkeypatch.setattr(tables, "_writer", lambda *_: writer)
    replace_table(spark.range(1), "/made-up")
    overwrite_partitions(spark.range(1), "/made-up", ("id",))
    assert seen == [[str(SHUFFLE_BYTES), str(SHUFFLE_PARTS)]] * 2
    assert [spark.conf.get(k, None) for k in keys] == before


def test_checking_hours_against_silver_moves_readings_once(spark):
    listed = sites(spark, [("A", "home", "north", 1.0, None)])
    silver = daily_silver(with_date_parts(readings(spark, ROWS)), listed).localCheckpoint()
    hourly = hourly_frame(silver).localCheckpoint()
    report = check_layers(silver, hourly, features_frame(hourly).localCheckpoint(), listed)
    assert _moves(report.where("rule = 'hourly_matches_silver'")) == 1
    found = as_set(report.where("rule LIKE '%match%'"), "rule", "checked", "violations")
    assert found == [("features_match_hourly", 3, 0), ("hourly_matches_silver", 3, 0)]
