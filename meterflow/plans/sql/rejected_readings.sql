-- Distinct raw rows that fail validation (NULL, NaN, negative, 500 and up).
SELECT DISTINCT site_id, reading_ts, consumption_kw, ingested_at, source_file,
       CAST(year(reading_ts) AS INTEGER) AS year,
       CAST(month(reading_ts) AS INTEGER) AS month,
       CAST(day(reading_ts) AS INTEGER) AS day
FROM meter_readings
WHERE NOT coalesce(consumption_kw IS NOT NULL AND NOT isnan(consumption_kw)
                   AND consumption_kw >= 0 AND consumption_kw < 500, false)
