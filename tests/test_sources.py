import datetime as dt
import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from meterflow.operators.cleaning import with_date_parts
from meterflow.schemas import DATE_PARTS, READING_SCHEMA
from meterflow.sources import (
    append_partitioned,
    compact_partitions,
    file_counts,
    read_table,
    replace_table,
    scan_date_range,
    scan_evolving,
    scan_partitioned,
)
from tests.plans import plan_text
from tests.rows import as_set, readings, sites, ts


def _folder() -> str:
    return tempfile.mkdtemp(prefix="meterflow-src-", dir="/tmp")


def _two_years(spark):
    return readings(
        spark,
        [
            ("A", ts(31, 23, year=2026, month=12), 1.0, ts(1, year=2027, month=1), "f1"),
            ("A", ts(1, 0, year=2027, month=1), 2.0, ts(1, 1, year=2027, month=1), "f2"),
        ],
    )


def test_partitioned_scan_reads_both_years_and_skips_root_files(spark):
    root = _folder()
    append_partitioned(with_date_parts(_two_years(spark)), root, DATE_PARTS)
    replace_table(sites(spark, [("A", "residential", "north", 1.0, None)]), os.path.join(root, "sites.parquet"))
    df = scan_partitioned(spark, root, READING_SCHEMA)
    assert as_set(df, "year", "month", "day") == [(2026, 12, 31), (2027, 1, 1)]


def test_append_is_not_idempotent(spark):
    root = _folder()
    rows = with_date_parts(_two_years(spark))
    append_partitioned(rows, root, DATE_PARTS)
    append_partitioned(rows, root, DATE_PARTS)
    assert scan_partitioned(spark, root, READING_SCHEMA).count() == 4


def test_replace_is_idempotent_and_null_partition_survives(spark):
    path = _folder() + "/t"
    df = spark.createDataFrame([("A", None, 1.0), ("B", "west", 2.0)], "site_id string, region string, v double")
    replace_table(df, path, ("region",))
    replace_table(df, path, ("region",))
    back = read_table(spark, path)
    assert as_set(back, "site_id", "region") == [("A", None), ("B", "west")]


def test_date_range_scan_prunes_partitions(spark):
    path = _folder() + "/t"
    rows = [("A", ts(d), float(d), ts(d, 1), "f") for d in range(2, 16)]
    replace_table(with_date_parts(readings(spark, rows)), path, DATE_PARTS)
    schema = read_table(spark, path).schema
    df = scan_date_range(spark, path, schema, dt.date(2026, 3, 9), dt.date(2026, 3, 15))
    assert df.count() == 7
    text = plan_text(df)
    assert "PartitionFilters" in text and "year" in text.split("PartitionFilters")[1].split("\n")[0]


def test_evolving_scan_fills_new_columns_with_null(spark):
    old, new = _folder() + "/old", _folder() + "/new"
    readings(spark, [("A", ts(2), 1.0, ts(2), "f")]).write.parquet(old)
    spark.createDataFrame(
        [("A", ts(3), 2.0, ts(3), "g", 230.0, "OK")],
        "site_id string, reading_ts timestamp, consumption_kw double, ingested_at timestamp, "
        "source_file string, voltage_v double, quality_code string",
    ).write.parquet(new)
    from meterflow.schemas import EVOLVED_READING_SCHEMA

    df = scan_evolving(spark, [old, new], EVOLVED_READING_SCHEMA)
    assert as_set(df, "source_file", "voltage_v", "quality_code") == [("f", None, None), ("g", 230.0, "OK")]


def test_compaction_spreads_one_busy_site_without_adding_files(spark):
    src, dst = _folder() + "/src", _folder() + "/dst"
    rows = [("HOT", ts(2 + i % 3, i % 24, i % 60), float(i), ts(5), "f") for i in range(900)]
    replace_table(with_date_parts(readings(spark, rows)).repartition(4), src, DATE_PARTS)
    before = read_table(spark, src)
    compact_partitions(before, dst, DATE_PARTS, ("site_id",), ("reading_ts",), rows_per_file=50)
    after = read_table(spark, dst)
    assert as_set(after) == as_set(before)
    assert all(1 < r["nb_files"] <= 4 for r in file_counts(after, DATE_PARTS).collect())


def test_compaction_keeps_rows_and_sorts_files_by_site(spark):
    src, dst = _folder() + "/src", _folder() + "/dst"
    rows = [(f"S{i % 7}", ts(2 + i % 3, i % 24), float(i), ts(5), "f") for i in range(300)]
    df = with_date_parts(readings(spark, rows)).repartition(6)
    replace_table(df, src, DATE_PARTS)
    before = read_table(spark, src)
    compact_partitions(before, dst, DATE_PARTS, ("site_id",), rows_per_file=1000)
    after = read_table(spark, dst)
    assert as_set(after) == as_set(before)
    counts_before = {tuple(r[:3]): r[3] for r in file_counts(before, DATE_PARTS).collect()}
    counts_after = {tuple(r[:3]): r[3] for r in file_counts(after, DATE_PARTS).collect()}
    assert counts_after.keys() == counts_before.keys()
    assert all(counts_after[k] <= counts_before[k] for k in counts_after)
    per_file = after.withColumn("_f", F.input_file_name()).groupBy("_f").agg(F.collect_list("site_id").alias("s"))
    for r in per_file.collect():
        assert r["s"] == sorted(r["s"])


def test_site_grid_is_landed_by_day(spark):
    from meterflow.operators.timeseries import land_site_grid

    root = _folder()
    entities = sites(spark, [("A", "residential", "north", 2.0, None), ("B", "commercial", "west", 5.0, None)])
    land_site_grid(entities, F.col("base_load_kw") * 2, root, ts(2), days=2, step_minutes=60)
    back = scan_partitioned(spark, root, READING_SCHEMA)
    assert back.count() == 2 * 48
    assert as_set(back.groupBy("site_id").agg(F.max("consumption_kw")), "site_id", "max(consumption_kw)") == [
        ("A", 4.0),
        ("B", 10.0),
    ]
    assert back.select("year", "month", "day").distinct().count() == 2


def test_catalog_tables_by_name(spark):
    from meterflow.sources import scan_table

    path = _folder() + "/cat"
    df = spark.createDataFrame([("A", 1.0)], "site_id string, v double")
    name = "meterflow_test_sites_" + os.path.basename(os.path.dirname(path)).replace("-", "_")
    replace_table(df, path, name=name)
    assert as_set(scan_table(spark, name)) == [("A", 1.0)]


def test_compaction_gives_every_file_a_task_of_its_own(spark):
    root = tempfile.mkdtemp(prefix="meterflow-tasks-")
    rows = spark.range(400).selectExpr("id % 20 AS part", "id AS site_id")
    rows.repartition(2).write.partitionBy("part").parquet(f"{root}/in")
    compact_partitions(spark.read.parquet(f"{root}/in"), f"{root}/out", ("part",), ("site_id",))
    files = [f.name for f in Path(root, "out").rglob("*.parquet")]
    assert len(files) == len({name.split("-")[1] for name in files}) == 20
    assert spark.read.parquet(f"{root}/out").count() == 400
