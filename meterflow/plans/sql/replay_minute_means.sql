-- Closed one-minute windows of the raw readings replayed by reading time.
WITH wm AS (SELECT max(reading_ts) - INTERVAL 10 MINUTE AS watermark FROM meter_readings)
SELECT struct_pack(start := date_trunc('minute', reading_ts),
                   "end" := date_trunc('minute', reading_ts) + INTERVAL 1 MINUTE) AS window,
       site_id, avg(consumption_kw) AS avg_consumption_kw
FROM meter_readings
GROUP BY date_trunc('minute', reading_ts), site_id
HAVING date_trunc('minute', reading_ts) + INTERVAL 1 MINUTE <= (SELECT watermark FROM wm)
