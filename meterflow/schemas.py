"""Declared schemas and default thresholds of the meter tables.

Every table is read with a declared schema rather than an inferred one, so a
stray or evolving file can never change a job's column types silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Valid readings lie in [VALID_MIN_KW, VALID_MAX_KW): 0 passes, 500 fails.
VALID_MIN_KW = 0.0
VALID_MAX_KW = 500.0

# Logical key of a reading.
READING_KEY = ("site_id", "reading_ts")

# Watermark delay and window length of the live aggregation.
WATERMARK_DELAY = "10 minutes"
MINUTE_WINDOW = "1 minute"

READING_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("reading_ts", T.TimestampType()),
        T.StructField("consumption_kw", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Newer raw files carry two more columns.
EVOLVED_READING_SCHEMA = T.StructType(
    READING_SCHEMA.fields
    + [
        T.StructField("voltage_v", T.DoubleType()),
        T.StructField("quality_code", T.StringType()),
    ]
)

SITE_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("site_type", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("base_load_kw", T.DoubleType()),
        T.StructField("install_date", T.TimestampType()),
    ]
)

LIVE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("consumption_kw", T.DoubleType()),
        T.StructField("received_ts", T.TimestampType()),
    ]
)

DATE_PARTS = ("year", "month", "day")
SITE_ATTRIBUTES = ("site_type", "region", "base_load_kw", "install_date")

BRONZE_COLUMNS = tuple(READING_SCHEMA.fieldNames()) + DATE_PARTS
SILVER_COLUMNS = BRONZE_COLUMNS + SITE_ATTRIBUTES
HOURLY_KEYS = ("site_id", "site_type", "region", "reading_hour")
HOURLY_COLUMNS = HOURLY_KEYS + ("avg_consumption_kw", "peak_consumption_kw", "nb_readings")
FEATURE_NAMES = ("hour_of_day", "day_of_week", "lag_1h", "lag_24h", "rolling_avg_24h")
FEATURE_COLUMNS = HOURLY_COLUMNS + FEATURE_NAMES


def _pick(columns, *schemas: T.StructType) -> T.StructType:
    fields = {f.name: f for schema in schemas for f in schema.fields}
    for part in DATE_PARTS:
        fields[part] = T.StructField(part, T.IntegerType())
    return T.StructType([fields[c] for c in columns])


EVOLVED_SILVER_COLUMNS = SILVER_COLUMNS + ("voltage_v", "quality_code")
SILVER_SCHEMA = _pick(SILVER_COLUMNS, READING_SCHEMA, SITE_SCHEMA)
EVOLVED_SILVER_SCHEMA = _pick(EVOLVED_SILVER_COLUMNS, EVOLVED_READING_SCHEMA, SITE_SCHEMA)

_HOURLY_FIELDS = [
    T.StructField("site_id", T.StringType()),
    T.StructField("site_type", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("reading_hour", T.TimestampType()),
    T.StructField("avg_consumption_kw", T.DoubleType()),
    T.StructField("peak_consumption_kw", T.DoubleType()),
    T.StructField("nb_readings", T.LongType()),
]
HOURLY_SCHEMA = T.StructType(_HOURLY_FIELDS)
FEATURE_SCHEMA = T.StructType(
    _HOURLY_FIELDS
    + [T.StructField(c, T.IntegerType()) for c in ("hour_of_day", "day_of_week")]
    + [T.StructField(c, T.DoubleType()) for c in ("lag_1h", "lag_24h", "rolling_avg_24h")]
)
