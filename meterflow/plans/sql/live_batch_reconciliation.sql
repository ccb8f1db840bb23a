-- Hourly load per site from live events and from batch readings.
WITH kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM meter_readings
    WHERE NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY site_id, reading_ts
), span AS (
    SELECT date_trunc('hour', min(event_ts)) AS a, date_trunc('hour', max(event_ts)) AS b FROM live_readings
), firsts AS (
    SELECT * FROM live_readings
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
), live AS (
    SELECT site_id, date_trunc('hour', event_ts) AS reading_hour, avg(consumption_kw) AS kw, count(*) AS n
    FROM firsts
    WHERE NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY ALL
), batch AS (
    SELECT site_id, date_trunc('hour', reading_ts) AS reading_hour, avg(consumption_kw) AS kw, count(*) AS n
    FROM kept, span WHERE date_trunc('hour', reading_ts) BETWEEN a AND b
    GROUP BY ALL
)
SELECT coalesce(l.site_id, b.site_id) AS site_id, coalesce(l.reading_hour, b.reading_hour) AS reading_hour,
       l.kw AS live_kw, coalesce(l.n, 0) AS nb_live, b.kw AS batch_kw, coalesce(b.n, 0) AS nb_batch,
       CASE WHEN b.kw <> 0 THEN l.kw / b.kw END AS live_to_batch
FROM live l FULL JOIN batch b ON l.site_id = b.site_id AND l.reading_hour = b.reading_hour
