-- Hourly mean, peak and count of silver rows per site, attributes and UTC hour.
WITH valid AS (
    SELECT * FROM meter_readings
    WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw)
      AND consumption_kw >= 0 AND consumption_kw < 500
), kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM valid GROUP BY site_id, reading_ts
), silver AS (
    SELECT k.*, s.site_type, s.region
    FROM kept k LEFT JOIN site_reference s ON k.site_id = s.site_id
)
SELECT site_id, site_type, region, date_trunc('hour', reading_ts) AS reading_hour,
       avg(consumption_kw) AS avg_consumption_kw,
       max(consumption_kw) AS peak_consumption_kw,
       count(*) AS nb_readings
FROM silver
GROUP BY site_id, site_type, region, date_trunc('hour', reading_ts)
