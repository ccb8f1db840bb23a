-- Runs of at least two consecutive hours with no kept reading at a site.
WITH kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM meter_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY site_id, reading_ts
), hours AS (SELECT DISTINCT site_id, date_trunc('hour', reading_ts) AS h FROM kept),
steps AS (SELECT site_id, h, lead(h) OVER (PARTITION BY site_id ORDER BY h) AS nxt FROM hours)
SELECT site_id, h + INTERVAL 1 HOUR AS gap_start, nxt AS gap_end,
       CAST((epoch(nxt) - epoch(h)) / 3600 - 1 AS BIGINT) AS gap_hours
FROM steps
WHERE nxt IS NOT NULL AND (epoch(nxt) - epoch(h)) / 3600 - 1 >= 2
