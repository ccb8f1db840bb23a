-- Hourly rows with UTC calendar parts, 1- and 24-row lags and the mean of up to
-- 24 earlier rows per site; rows of one hour ordered by site_type, region.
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
), hourly AS (
    SELECT site_id, site_type, region, date_trunc('hour', reading_ts) AS reading_hour,
           avg(consumption_kw) AS avg_consumption_kw,
           max(consumption_kw) AS peak_consumption_kw,
           count(*) AS nb_readings
    FROM silver
    GROUP BY site_id, site_type, region, date_trunc('hour', reading_ts)
)
SELECT site_id, site_type, region, reading_hour, avg_consumption_kw,
       peak_consumption_kw, nb_readings,
       CAST(hour(reading_hour) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(reading_hour) + 1 AS INTEGER) AS day_of_week,
       lag(avg_consumption_kw, 1) OVER w AS lag_1h,
       lag(avg_consumption_kw, 24) OVER w AS lag_24h,
       avg(avg_consumption_kw) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_avg_24h
FROM hourly
WINDOW w AS (PARTITION BY site_id
             ORDER BY reading_hour, site_type ASC NULLS FIRST, region ASC NULLS FIRST)
