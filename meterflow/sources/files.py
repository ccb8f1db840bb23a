"""Readers: always with a declared schema, so files cannot change column types."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.schemas import DATE_PARTS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a single-file Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read unpartitioned Parquet (a file or a folder of files)."""
    return spark.read.schema(schema).parquet(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its qualified name (``catalog.schema.table``)."""
    return spark.table(name)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a table written by these jobs; partition folders become columns.

    With a schema, columns missing from older files read as NULL, which is how a
    table reads after it gained columns.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _with_date_columns(schema: T.StructType, parts: Sequence[str]) -> T.StructType:
    names = set(schema.fieldNames())
    extra = [T.StructField(p, T.IntegerType()) for p in parts if p not in names]
    return T.StructType(schema.fields + extra)


def scan_partitioned(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    parts: Sequence[str] = DATE_PARTS,
) -> DataFrame:
    """Read a ``year=/month=/day=`` raw zone; the folder names become int columns.

    Only the partition folders are read: a side file at the root (such as a
    dimension dropped next to the readings) is not. ``basePath`` keeps ``year``
    as a column and lets several years be read together.
    """
    root = root.rstrip("/")
    return (
        spark.read.schema(_with_date_columns(schema, parts))
        .option("basePath", root)
        .parquet(f"{root}/{parts[0]}=*")
    )


def _date_filter(start: dt.date, end: dt.date) -> F.Column:
    """Predicate on year, month, day only, so Spark prunes whole folders."""
    key = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    lo = start.year * 10000 + start.month * 100 + start.day
    hi = end.year * 10000 + end.month * 100 + end.day
    return (key >= F.lit(lo)) & (key <= F.lit(hi))


def scan_date_range(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Rows of a date-partitioned table whose folder date lies in [start, end].

    The filter touches only the partition columns, so it becomes a
    ``PartitionFilters`` entry of the scan and the other days' files are never
    listed or opened.
    """
    return read_table(spark, root, schema).where(_date_filter(start, end))


def scan_evolving(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read files whose columns grew over time in one scan with the widest schema.

    Columns are matched by name; rows from files without a column read NULL
    there. Nothing is deduplicated.
    """
    return spark.read.schema(schema).parquet(*paths)


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames with different columns, matched by name, NULL where missing."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
