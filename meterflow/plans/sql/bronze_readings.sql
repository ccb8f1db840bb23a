-- Raw readings with the UTC date parts of reading_ts.
SELECT site_id, reading_ts, consumption_kw, ingested_at, source_file,
       CAST(year(reading_ts) AS INTEGER) AS year,
       CAST(month(reading_ts) AS INTEGER) AS month,
       CAST(day(reading_ts) AS INTEGER) AS day
FROM meter_readings
