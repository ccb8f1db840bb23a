-- Registered sites whose last valid reading known at 2026-03-09 12:00 UTC is
-- more than 3 hours old, or that have none.
WITH known AS (
    SELECT site_id, max(reading_ts) AS last_valid_ts FROM meter_readings
    WHERE ingested_at <= TIMESTAMPTZ '2026-03-09 12:00:00+00'
      AND reading_ts <= TIMESTAMPTZ '2026-03-09 12:00:00+00'
      AND consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY site_id
), registered AS (SELECT DISTINCT site_id FROM site_reference)
SELECT r.site_id, k.last_valid_ts,
       (epoch_us(TIMESTAMPTZ '2026-03-09 12:00:00+00') - epoch_us(k.last_valid_ts)) / 3600e6 AS silent_hours
FROM registered r LEFT JOIN known k ON r.site_id = k.site_id
WHERE k.last_valid_ts IS NULL
   OR k.last_valid_ts < TIMESTAMPTZ '2026-03-09 12:00:00+00' - INTERVAL 3 HOUR
