"""Intermediate tables in the shared work folder, and batches and shuffles of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meterflow.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written once to the shared work folder and read back.

    Later steps then depend on files that every executor reaches, not on the
    local output of executors that may be lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, size: int, task_size: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into tasks of about ``task_size``, given the ``size`` of all rows in the same unit.

    The session's partition count is used, which adaptive execution may lower, unless the rows need more.
    """
    tasks = 1 + size // task_size
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def return_memory() -> None:
    """Give freed memory back to the system. Without it a process keeps what its largest batch took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_batches(
    df: DataFrame, convert: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | T.StructType
) -> DataFrame:
    """``mapInArrow`` for functions that need much memory for a batch.

    Spark keeps its Python processes for the tasks of later stages, so each returns its memory after every batch.
    """

    def fed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            del batch
            return_memory()

    def lean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from convert(fed(batches))
        return_memory()

    return df.mapInArrow(lean, schema)
