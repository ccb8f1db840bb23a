-- Closed one-minute windows of the live events (end at most the greatest
-- event time less 10 minutes): mean of non-NULL values per site.
WITH wm AS (SELECT max(event_ts) - INTERVAL 10 MINUTE AS watermark FROM live_readings)
SELECT struct_pack(start := date_trunc('minute', event_ts),
                   "end" := date_trunc('minute', event_ts) + INTERVAL 1 MINUTE) AS window,
       site_id, avg(consumption_kw) AS avg_consumption_kw
FROM live_readings
GROUP BY date_trunc('minute', event_ts), site_id
HAVING date_trunc('minute', event_ts) + INTERVAL 1 MINUTE <= (SELECT watermark FROM wm)
