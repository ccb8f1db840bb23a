-- Row counts of the six layer tables.
WITH valid AS (
    SELECT DISTINCT site_id, reading_ts FROM meter_readings
    WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
),
rejected AS (
    SELECT DISTINCT * FROM meter_readings
    WHERE NOT (consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500)
),
silver AS (SELECT valid.site_id, reading_ts, site_type, region FROM valid LEFT JOIN site_reference USING (site_id)),
hourly AS (SELECT DISTINCT site_id, site_type, region, date_trunc('hour', reading_ts) FROM silver)
SELECT 'bronze_smart_meters' AS table_name, CAST(NULL AS VARCHAR) AS partitioned_by, count(*) AS nb_rows FROM meter_readings
UNION ALL SELECT 'site_reference', NULL, count(*) FROM site_reference
UNION ALL SELECT 'silver_rejected', NULL, count(*) FROM rejected
UNION ALL SELECT 'silver_smart_meters', 'year,month,day', count(*) FROM silver
UNION ALL SELECT 'gold_consumption_hourly', 'region', count(*) FROM hourly
UNION ALL SELECT 'gold_forecast_features', 'region', count(*) FROM hourly
