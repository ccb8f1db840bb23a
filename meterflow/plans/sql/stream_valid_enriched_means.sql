-- Closed one-minute windows of valid live readings joined to every site row.
WITH wm AS (SELECT max(event_ts) - INTERVAL 10 MINUTE AS watermark FROM live_readings),
valid AS (
    SELECT l.site_id, l.event_ts, l.consumption_kw, s.site_type, s.region
    FROM live_readings l LEFT JOIN site_reference s ON l.site_id = s.site_id
    WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
)
SELECT struct_pack(start := date_trunc('minute', event_ts),
                   "end" := date_trunc('minute', event_ts) + INTERVAL 1 MINUTE) AS window,
       site_id, site_type, region, avg(consumption_kw) AS avg_consumption_kw, count(*) AS nb_readings
FROM valid
GROUP BY date_trunc('minute', event_ts), site_id, site_type, region
HAVING date_trunc('minute', event_ts) + INTERVAL 1 MINUTE <= (SELECT watermark FROM wm)
