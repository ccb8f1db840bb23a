-- Per site: first and last hour with a kept reading, hours expected and seen.
WITH kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM meter_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY site_id, reading_ts
), hours AS (SELECT DISTINCT site_id, date_trunc('hour', reading_ts) AS h FROM kept)
SELECT site_id, min(h) AS first_hour, max(h) AS last_hour,
       CAST((epoch(max(h)) - epoch(min(h))) / 3600 + 1 AS BIGINT) AS expected_hours,
       count(*) AS observed_hours,
       CAST((epoch(max(h)) - epoch(min(h))) / 3600 + 1 AS BIGINT) - count(*) AS missing_hours
FROM hours GROUP BY site_id
