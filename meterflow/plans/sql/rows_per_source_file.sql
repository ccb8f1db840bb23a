-- Rows and time ranges per raw file, over both batches.
WITH both_batches AS (
    SELECT source_file, reading_ts, ingested_at FROM meter_readings
    UNION ALL
    SELECT source_file, reading_ts, ingested_at FROM late_readings
)
SELECT source_file, count(*) AS nb_rows,
       min(reading_ts) AS min_reading_ts, max(reading_ts) AS max_reading_ts,
       min(ingested_at) AS min_ingested_at, max(ingested_at) AS max_ingested_at
FROM both_batches GROUP BY source_file
