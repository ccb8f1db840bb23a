-- Closed one-hour windows of valid live readings: mean, peak and count per site.
WITH wm AS (SELECT max(event_ts) - INTERVAL 10 MINUTE AS watermark FROM live_readings)
SELECT struct_pack(start := date_trunc('hour', event_ts),
                   "end" := date_trunc('hour', event_ts) + INTERVAL 1 HOUR) AS window,
       site_id, avg(consumption_kw) AS avg_consumption_kw, max(consumption_kw) AS peak_consumption_kw,
       count(*) AS nb_readings
FROM live_readings
WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
GROUP BY date_trunc('hour', event_ts), site_id
HAVING date_trunc('hour', event_ts) + INTERVAL 1 HOUR <= (SELECT watermark FROM wm)
