-- What each rule checks in correctly built tables, and the violations the input itself causes.
WITH kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM meter_readings
    WHERE NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY site_id, reading_ts
), silver AS (
    SELECT k.site_id, k.reading_ts, s.site_type, s.region, s.site_id IS NULL AS unknown
    FROM kept k LEFT JOIN site_reference s ON k.site_id = s.site_id
), hourly AS (
    SELECT DISTINCT site_id, site_type, region, date_trunc('hour', reading_ts) AS reading_hour FROM silver
)
SELECT 'silver_in_range' AS rule, count(*) AS checked, 0 AS violations FROM silver
UNION ALL SELECT 'silver_unique_key', count(*), count(*) - (SELECT count(*) FROM kept) FROM silver
UNION ALL SELECT 'silver_known_site', count(*), count(*) FILTER (unknown) FROM silver
UNION ALL SELECT 'hourly_matches_silver', count(*), 0 FROM hourly
UNION ALL SELECT 'hourly_unique_site_hour', count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT site_id, reading_hour FROM hourly)) FROM hourly
UNION ALL SELECT 'features_match_hourly', count(*), 0 FROM hourly
