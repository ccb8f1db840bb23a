-- Per UTC date: keys in both silver and the valid updates, in the updates
-- only, and in silver only.
WITH before AS (
    SELECT DISTINCT site_id, reading_ts FROM meter_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
), upd AS (
    SELECT DISTINCT site_id, reading_ts FROM late_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
), tagged AS (
    SELECT coalesce(b.site_id, u.site_id) AS site_id, coalesce(b.reading_ts, u.reading_ts) AS reading_ts,
           b.site_id IS NOT NULL AS in_before, u.site_id IS NOT NULL AS in_upd
    FROM before b FULL OUTER JOIN upd u ON b.site_id = u.site_id AND b.reading_ts = u.reading_ts
)
SELECT CAST(reading_ts AS DATE) AS reading_date,
       count(*) FILTER (WHERE in_before AND in_upd) AS updated,
       count(*) FILTER (WHERE in_upd AND NOT in_before) AS inserted,
       count(*) FILTER (WHERE in_before AND NOT in_upd) AS unchanged
FROM tagged GROUP BY 1
