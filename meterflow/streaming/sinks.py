"""Append-mode stream sinks with checkpoints."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = "30 seconds"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep stream state in RocksDB on local disk instead of the executors' JVM heap.

    Use it when the state (open windows times sites, or message ids within the
    watermark) outgrows memory. It must be set before a query first starts; the
    checkpoint then records the provider.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


# State of all tasks of an executor shares one bounded cache. Rows are not
# counted, which would look up every key once more.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def rocksdb_state(spark) -> Iterator[None]:
    """Queries started within keep their state on local disk, with bounded memory; later ones are not affected."""
    before = {key: spark.conf.get(key, None) for key in _ROCKSDB_SETTINGS}
    for key, value in _ROCKSDB_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    table: str | None = None,
    fmt: str = "parquet",
    query_name: str | None = None,
) -> StreamingQuery:
    """Append each finished row (a closed window) once to the table at ``path``.

    Progress, source offsets and aggregation state live in ``checkpoint``; a
    restarted query resumes from it. With ``available_now`` the query works off
    everything available in bounded batches and stops; otherwise it runs one
    micro-batch per ``trigger`` until stopped. With ``table`` the folder is
    also registered under that catalog name.
    """
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    if table:
        return writer.option("path", path).toTable(table)
    return writer.start(path)


def drain(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    """Process everything available now into ``path``, then stop; re-raises failures."""
    query = append_stream(df, path, checkpoint, available_now=True, fmt=fmt)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
