-- Live events that no other of the site follows within two hours, once the watermark has passed that time.
WITH events AS (
    SELECT DISTINCT site_id, event_ts FROM live_readings
), followed AS (
    SELECT *, lead(event_ts) OVER (PARTITION BY site_id ORDER BY event_ts) AS next_ts FROM events
)
SELECT site_id, event_ts AS last_event_ts, event_ts + INTERVAL 2 HOUR AS alert_ts
FROM followed
WHERE (next_ts IS NULL OR next_ts > event_ts + INTERVAL 2 HOUR)
  AND event_ts + INTERVAL 2 HOUR <= (SELECT max(event_ts) FROM events) - INTERVAL 10 MINUTE
