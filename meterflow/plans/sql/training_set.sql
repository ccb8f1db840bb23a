-- A 5% sample of complete rows and an 80/20 split, each drawn from the md5 of
-- 'seed:purpose:' and the row's keys: the first eight hex digits over 2^32.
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
), features AS (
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
), complete AS (
    SELECT * FROM features
    WHERE lag_1h IS NOT NULL AND NOT isnan(lag_1h)
      AND lag_24h IS NOT NULL AND NOT isnan(lag_24h)
      AND rolling_avg_24h IS NOT NULL AND NOT isnan(rolling_avg_24h)
), drawn AS (
    SELECT *,
           CAST(('0x' || substr(md5('42:sample:' || concat_ws('|', coalesce(site_id, '\N'), coalesce(site_type, '\N'), coalesce(region, '\N'), CAST(epoch_us(reading_hour) AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_sample,
           CAST(('0x' || substr(md5('42:split:' || concat_ws('|', coalesce(site_id, '\N'), coalesce(site_type, '\N'), coalesce(region, '\N'), CAST(epoch_us(reading_hour) AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_split
    FROM complete
)
SELECT site_id, site_type, region, reading_hour, hour_of_day, day_of_week, lag_1h, lag_24h,
       rolling_avg_24h, avg_consumption_kw AS label,
       CASE WHEN u_split < 0.2 THEN 'test' ELSE 'train' END AS split
FROM drawn WHERE u_sample < 0.05
