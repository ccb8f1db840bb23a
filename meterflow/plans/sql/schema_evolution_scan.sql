-- Both batches stacked by name; the older rows have no voltage or quality code.
SELECT site_id, reading_ts, consumption_kw, ingested_at, source_file,
       CAST(NULL AS DOUBLE) AS voltage_v, CAST(NULL AS VARCHAR) AS quality_code
FROM meter_readings
UNION ALL
SELECT site_id, reading_ts, consumption_kw, ingested_at, source_file, voltage_v, quality_code
FROM late_readings
