-- Closed five-minute windows starting every minute: mean per site.
WITH wm AS (SELECT max(event_ts) - INTERVAL 10 MINUTE AS watermark FROM live_readings),
placed AS (
    SELECT site_id, consumption_kw,
           date_trunc('minute', event_ts) - to_minutes(k) AS window_start
    FROM live_readings, range(0, 5) AS r(k)
)
SELECT struct_pack(start := window_start, "end" := window_start + INTERVAL 5 MINUTE) AS window,
       site_id, avg(consumption_kw) AS avg_consumption_kw
FROM placed
GROUP BY window_start, site_id
HAVING window_start + INTERVAL 5 MINUTE <= (SELECT watermark FROM wm)
