-- One row per rule: rows checked and rows violating it.
WITH valid AS (SELECT * FROM meter_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500)
SELECT 'not_null' AS rule,
       CAST((SELECT count(*) FROM meter_readings) AS BIGINT) AS checked,
       CAST((SELECT count(*) FROM meter_readings WHERE consumption_kw IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'in_range', (SELECT count(*) FROM meter_readings),
       (SELECT count(*) FROM meter_readings WHERE consumption_kw IS NOT NULL
          AND (isnan(consumption_kw) OR consumption_kw < 0 OR consumption_kw >= 500))
UNION ALL
SELECT 'unique_key', (SELECT count(*) FROM valid),
       (SELECT count(*) FROM valid) - (SELECT count(*) FROM (SELECT DISTINCT site_id, reading_ts FROM valid))
UNION ALL
SELECT 'known_site', (SELECT count(*) FROM meter_readings),
       (SELECT count(*) FROM meter_readings WHERE site_id NOT IN (SELECT site_id FROM site_reference))
UNION ALL
SELECT 'unique_site', (SELECT count(*) FROM site_reference),
       (SELECT count(*) FROM site_reference) - (SELECT count(DISTINCT site_id) FROM site_reference)
