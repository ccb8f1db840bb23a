"""Writers for layered tables stored as Parquet folders.

Parquet has no transaction log, so every writer either replaces a whole
folder, replaces only the partitions present in its input, or appends. A job
never replaces a whole folder that it is reading from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Partition folders that one task writes side by side. A task whose rows lie in
# more folders sorts the remaining rows by folder.
OPEN_FILES = 24
# Readings are mostly numbers that Spark's default codec barely shrinks.
PARQUET_CODEC = "zstd"

SCAN_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Stored readings are compressed to about 10 bytes each. Spark's default of 128 MB
# would give a task 13 million of them, too many groups to hold while it aggregates.
SCAN_BYTES = 32 * 1024 * 1024

SHUFFLE_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Shuffled readings take about 25 bytes each, but 200 and more in memory. Spark's
# default of 64 MB would let a task sort half a gigabyte.
SHUFFLE_BYTES = 32 * 1024 * 1024
SHUFFLE_PARTS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Adaptive execution joins small partitions but does not split large ones, so
# shuffles start with many.
SHUFFLE_PARTS = 1000


@contextmanager
def _setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def open_files(spark: SparkSession, most: int = OPEN_FILES) -> Iterator[None]:
    """Let each task write up to ``most`` partition folders at once, instead of first sorting its rows by folder.

    Rows then keep their order, and no task has to hold or spill all of its rows
    for that sort.
    """
    with _setting(spark, OPEN_FILES_KEY, most):
        yield


def _byte_count(size: str) -> int:
    """The bytes that a Spark size such as ``16m`` or ``128MB`` stands for."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "_kmgtp".index(unit or "_")


@contextmanager
def short_scans(spark: SparkSession, most: int = SCAN_BYTES) -> Iterator[None]:
    """Let each task read at most ``most`` bytes of files, so that what it aggregates stays in memory.

    A session that already reads less per task keeps its own limit.
    """
    with _setting(spark, SCAN_BYTES_KEY, min(most, _byte_count(spark.conf.get(SCAN_BYTES_KEY)))):
        yield


@contextmanager
def short_sorts(spark: SparkSession, most: int = SHUFFLE_BYTES) -> Iterator[None]:
    """Let each task take at most about ``most`` bytes from a shuffle, so that what it sorts stays in memory.

    A session with smaller partitions, or with its own number of them to start from, keeps these.
    """
    parts = int(spark.conf.get(SHUFFLE_PARTS_KEY, None) or SHUFFLE_PARTS)
    with (
        _setting(spark, SHUFFLE_BYTES_KEY, min(most, _byte_count(spark.conf.get(SHUFFLE_BYTES_KEY)))),
        _setting(spark, SHUFFLE_PARTS_KEY, parts),
    ):
        yield


def _writer(df: DataFrame, partition_by: Sequence[str], fmt: str):
    writer = df.write.format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", PARQUET_CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    name: str | None = None,
) -> None:
    """Replace the data and schema of the table at ``path``; a rerun is idempotent.

    Every old partition goes, including those the new data lacks. With ``name``
    the folder is also registered as an external catalog table.
    """
    writer = (
        _writer(df, partition_by, fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    with open_files(df.sparkSession), short_scans(df.sparkSession), short_sorts(df.sparkSession):
        if name:
            writer.option("path", path).saveAsTable(name)
        else:
            writer.save(path)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """Replace only the partitions that occur in ``df``; all others stay.

    The partition key must be a function of the row key, so that a key never
    lives in two partitions. Partitions are replaced one by one, not atomically,
    and a partition that would become empty is left as it was. ``df`` may read
    from ``path``: the old partitions go only after all new ones are written.
    Rows that cannot be built again should then be staged elsewhere first.
    """
    writer = _writer(df, partition_by, fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with open_files(df.sparkSession), short_scans(df.sparkSession), short_sorts(df.sparkSession):
        writer.save(path)


def append_partitioned(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """Append rows into ``col=value`` folders; each run adds its rows again.

    Rows are grouped by the partition columns before writing, so each folder
    gets few files. The ``rebalance`` hint lets adaptive execution split a large
    day over several tasks instead of sending a whole day to one.
    """
    grouped = df.hint("rebalance", *partition_by)
    with open_files(df.sparkSession):
        _writer(grouped, partition_by, fmt).mode("append").save(root)


def compact_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    spread_by: Sequence[str] = (),
    rows_per_file: int = 2_000_000,
    fmt: str = "parquet",
) -> None:
    """Write ``df`` to ``path`` as few large files per partition, sorted by ``cluster_by``.

    Each partition gets as many slices as its rows need, but never more than it
    has files now. A row's slice follows from a hash of ``cluster_by`` and
    ``spread_by``, so one busy key spreads over all slices of its partition.
    Within each file rows are ordered by ``cluster_by``, which makes row group
    statistics selective for site lookups. Each slice has a task of its own, so
    that no task sorts the rows of several files at once. ``path`` must not be
    the folder ``df`` reads from.
    """
    sizes = (
        df.select(*[F.col(c).alias(f"_of_{c}") for c in partition_by], F.input_file_name().alias("_file"))
        .groupBy(*[f"_of_{c}" for c in partition_by])
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct("_file").alias("_files"))
        .withColumn("_slices", F.least(F.ceil(F.col("_rows") / rows_per_file), F.col("_files")))
        .drop("_rows", "_files")
    )
    # One row per partition folder: no more than the driver lists to read the table.
    earlier = Window.orderBy(*[f"_of_{c}" for c in partition_by]).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_first", F.coalesce(F.sum("_slices").over(earlier), F.lit(0)))
    tasks = max(1, sizes.agg(F.sum("_slices").alias("n")).first()["n"] or 0)
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in partition_by]
    slice_of_row = F.pmod(F.xxhash64(*cluster_by, *spread_by), F.col("_slices"))
    task = (F.col("_first") + slice_of_row).cast("int")
    placed = df.join(F.broadcast(sizes), same).repartitionById(tasks, task)
    placed = placed.sortWithinPartitions(*partition_by, *cluster_by)
    (
        _writer(placed.select(df.columns), partition_by, fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .save(path)
    )


def file_counts(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Number of data files per partition of a table read from files."""
    return (
        df.select(*partition_by, F.input_file_name().alias("_file"))
        .groupBy(*partition_by)
        .agg(F.countDistinct("_file").alias("nb_files"))
    )
