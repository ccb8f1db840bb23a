"""Streaming jobs over the live meter events and over replayed raw files.

Each job defines one streaming query: a file source with a declared schema, a
10-minute watermark on event time, a window aggregation, and an append-mode
Parquet sink with a checkpoint. The functions here work off the data present
now and return the sink table; :func:`run_live_minute_means` starts the same
query with the 30-second trigger for continuous running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions import valid_reading
from meterflow.operators.enrichment import enrich
from meterflow.plans import inputs
from meterflow.plans.layers import broadcastable
from meterflow.schemas import LIVE_SCHEMA, READING_SCHEMA
from meterflow.session import pin_utc, run_folder
from meterflow.sources import read_table
from meterflow.streaming.aggregations import drop_redeliveries, silences, windowed_mean, windowed_stats, with_lateness
from meterflow.streaming.sinks import append_stream, drain, rocksdb_state, use_rocksdb_state
from meterflow.streaming.sources import file_stream, rate_source, site_key, table_stream, to_readings


def live_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live events table as a stream, with the 10-minute watermark on event_ts."""
    return with_lateness(table_stream(spark, tables_dir, inputs.LIVE, LIVE_SCHEMA), "event_ts")


def landed_events(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Live events from files that keep arriving in a folder, with the same watermark."""
    return with_lateness(file_stream(spark, folder, LIVE_SCHEMA, max_files_per_trigger=max_files), "event_ts")


def minute_means(events: DataFrame) -> DataFrame:
    """One-minute tumbling mean per site id as sent; nothing validated or removed."""
    return windowed_mean(events, ("site_id",), "event_ts", "consumption_kw")


def run_to_table(spark: SparkSession, job: str, stream: DataFrame) -> DataFrame:
    """Drain ``stream`` into a new table of the work root and read the table back."""
    folder = run_folder(spark, job)
    sink, checkpoint = f"{folder}/table", f"{folder}/checkpoint"
    drain(stream, sink, checkpoint)
    return read_table(spark, sink, stream.schema)


def run_live_minute_means(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: str = "30 seconds",
    rocksdb_state: bool = False,
) -> StreamingQuery:
    """Start the continuous one-minute aggregation of live events; returns the query.

    With ``rocksdb_state`` the window state lives in RocksDB rather than on
    the JVM heap, for streams with many sites.
    """
    pin_utc(spark)
    if rocksdb_state:
        use_rocksdb_state(spark)
    return append_stream(minute_means(landed_events(spark, source)), sink, checkpoint, trigger)


def stream_minute_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed one-minute windows of the live stream: mean load per site."""
    pin_utc(spark)
    out = run_to_table(spark, "live_minute_means", minute_means(live_events(spark, tables_dir)))
    return out.select("window", "site_id", "avg_consumption_kw")


def replay_minute_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reading files replayed as a stream: closed one-minute means per site.

    Nearly every reading opens a window of its own, and all of them stay open until
    the history is read. That state is kept on local disk.
    """
    pin_utc(spark)
    raw = with_lateness(table_stream(spark, tables_dir, inputs.READINGS, READING_SCHEMA), "reading_ts")
    with rocksdb_state(spark):
        out = run_to_table(spark, "replay_minute_means", windowed_mean(raw))
    return out.select("window", "site_id", "avg_consumption_kw")


def stream_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered events dropped by id, then one-minute mean and event count per site."""
    pin_utc(spark)
    events = drop_redeliveries(live_events(spark, tables_dir), "event_id")
    stats = windowed_stats(events, ("site_id",), "event_ts", count_name="nb_events")
    out = run_to_table(spark, "live_dedup_means", stats)
    return out.select("window", "site_id", "avg_consumption_kw", "nb_events")


def stream_valid_enriched_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute means of valid live readings with site type and region attached.

    The site table is static; each micro-batch joins to it, broadcast when its
    size allows.
    """
    pin_utc(spark)
    sites = inputs.sites(spark, tables_dir).select("site_id", "site_type", "region")
    valid = live_events(spark, tables_dir).where(valid_reading())
    enriched = enrich(valid, sites, "site_id", broadcastable(sites))
    stats = windowed_stats(enriched, ("site_id", "site_type", "region"), "event_ts")
    out = run_to_table(spark, "live_enriched_means", stats)
    return out.select("window", "site_id", "site_type", "region", "avg_consumption_kw", "nb_readings")


def stream_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean, peak and count of valid live readings, once each hour closes."""
    pin_utc(spark)
    valid = live_events(spark, tables_dir).where(valid_reading())
    stats = windowed_stats(valid, ("site_id",), "event_ts", size="1 hour", with_peak=True)
    out = run_to_table(spark, "live_hourly_rollup", stats)
    return out.select("window", "site_id", "avg_consumption_kw", "peak_consumption_kw", "nb_readings")


def stream_sliding_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute means per site, a new window starting every minute."""
    pin_utc(spark)
    events = live_events(spark, tables_dir)
    means = windowed_mean(events, ("site_id",), "event_ts", size="5 minutes", slide="1 minute")
    out = run_to_table(spark, "live_sliding_means", means)
    return out.select("window", "site_id", "avg_consumption_kw")


def run_silence_alerts(spark: SparkSession, events: DataFrame, sink: str, checkpoint: str, max_silence: str = "2 hours") -> DataFrame:
    """Append an alert for every new silence in ``events`` to ``sink`` and return all alerts.

    Sites with open silences are kept in ``checkpoint``, so a restart neither loses nor repeats an alert.
    """
    alerts = silences(events, max_silence)
    drain(alerts, sink, checkpoint)
    return read_table(spark, sink, alerts.schema)


def live_silence_alerts(spark: SparkSession, tables_dir: str, max_silence: str = "2 hours") -> DataFrame:
    """One alert per time that a live meter sent nothing for longer than ``max_silence``."""
    pin_utc(spark)
    folder = run_folder(spark, "live_silence_alerts")
    events = live_events(spark, tables_dir)
    return run_silence_alerts(spark, events, f"{folder}/table", f"{folder}/checkpoint", max_silence)


def rate_load_stream(spark: SparkSession, rows_per_second: int = 20000, n_sites: int = 500000) -> DataFrame:
    """Synthetic readings at a fixed rate, aggregated into one-minute means per site.

    Site numbers cycle through ``n_sites`` and are formatted like real site ids;
    the load is a deterministic function of the row number, so reruns agree.
    """
    pin_utc(spark)
    rate = rate_source(spark, rows_per_second)
    value = (F.pmod(F.xxhash64("value"), F.lit(1000)) / F.lit(100.0)) + F.lit(1.0)
    readings = to_readings(rate, site_key(F.pmod(F.col("value"), F.lit(n_sites))), F.col("timestamp"), value)
    return windowed_mean(with_lateness(readings, "reading_ts"))


def run_rate_load_test(
    spark: SparkSession, sink: str, checkpoint: str, rows_per_second: int = 20000, trigger: str = "30 seconds"
) -> StreamingQuery:
    """Start the load-test stream into ``sink``; the caller stops it."""
    return append_stream(rate_load_stream(spark, rows_per_second), sink, checkpoint, trigger)


def replay_live_windows(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_batch: int | None = 1,
) -> DataFrame:
    """Work off the live event files of ``source`` one batch per file, then stop.

    Files are taken in arrival (modification time) order. Each batch moves the
    watermark to its greatest event time less 10 minutes; a later row whose
    one-minute window already ended by the watermark is dropped, with no side
    output. Restarting with the same checkpoint resumes after the last file
    taken. Returns the sink table: closed windows, mean and row count per site.
    """
    pin_utc(spark)
    events = landed_events(spark, source, max_files_per_batch)
    stats = windowed_stats(events, ("site_id",), "event_ts")
    drain(stats, sink, checkpoint)
    return read_table(spark, sink, stats.schema).select("window", "site_id", "avg_consumption_kw", "nb_readings")


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "stream_minute_means",
    "replay_minute_means",
    "stream_dedup_events",
    "stream_valid_enriched_means",
    "stream_hourly_rollup",
    "stream_sliding_means",
    "live_silence_alerts",
)
