-- Closed one-minute windows over distinct live events: mean and event count.
WITH events AS (
    SELECT DISTINCT ON (event_id) event_id, site_id, event_ts, consumption_kw FROM live_readings
), wm AS (SELECT max(event_ts) - INTERVAL 10 MINUTE AS watermark FROM live_readings)
SELECT struct_pack(start := date_trunc('minute', event_ts),
                   "end" := date_trunc('minute', event_ts) + INTERVAL 1 MINUTE) AS window,
       site_id, avg(consumption_kw) AS avg_consumption_kw, count(DISTINCT event_id) AS nb_events
FROM events
GROUP BY date_trunc('minute', event_ts), site_id
HAVING date_trunc('minute', event_ts) + INTERVAL 1 MINUTE <= (SELECT watermark FROM wm)
