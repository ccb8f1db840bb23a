-- Clock-hour lags and the trailing 24-hour mean on the gap-filled grid.
WITH kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM meter_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY site_id, reading_ts
), hourly AS (
    SELECT site_id, date_trunc('hour', reading_ts) AS reading_hour,
           avg(consumption_kw) AS avg_consumption_kw,
           max(consumption_kw) AS peak_consumption_kw,
           count(*) AS nb_readings
    FROM kept GROUP BY 1, 2
), bounds AS (
    SELECT site_id, min(reading_hour) AS first_hour, max(reading_hour) AS last_hour
    FROM hourly GROUP BY site_id
), grid AS (
    SELECT b.site_id, g.reading_hour
    FROM bounds b, LATERAL (
        SELECT unnest(generate_series(b.first_hour, b.last_hour, INTERVAL 1 HOUR)) AS reading_hour) g
), filled AS (
    SELECT g.site_id, g.reading_hour, h.avg_consumption_kw, h.peak_consumption_kw,
           CAST(coalesce(h.nb_readings, 0) AS BIGINT) AS nb_readings
    FROM grid g LEFT JOIN hourly h ON g.site_id = h.site_id AND g.reading_hour = h.reading_hour
)
SELECT site_id, reading_hour, avg_consumption_kw,
       CAST(hour(reading_hour) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(reading_hour) + 1 AS INTEGER) AS day_of_week,
       lag(avg_consumption_kw, 1) OVER w AS lag_1h,
       lag(avg_consumption_kw, 24) OVER w AS lag_24h,
       avg(avg_consumption_kw) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_avg_24h
FROM filled
WINDOW w AS (PARTITION BY site_id ORDER BY reading_hour)
