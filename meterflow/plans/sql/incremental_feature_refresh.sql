-- The feature table computed from silver after the merge.
WITH valid AS (
    SELECT * FROM meter_readings
    WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw)
      AND consumption_kw >= 0 AND consumption_kw < 500
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY site_id, reading_ts
        ORDER BY consumption_kw, ingested_at, source_file) AS rn
    FROM valid
), silver AS (
SELECT r.site_id, r.reading_ts, r.consumption_kw, r.ingested_at, r.source_file,
       CAST(year(r.reading_ts) AS INTEGER) AS year,
       CAST(month(r.reading_ts) AS INTEGER) AS month,
       CAST(day(r.reading_ts) AS INTEGER) AS day,
       s.site_type, s.region, s.base_load_kw, s.install_date
FROM ranked r LEFT JOIN site_reference s ON r.site_id = s.site_id
WHERE r.rn = 1
), upd_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY site_id, reading_ts
        ORDER BY ingested_at DESC, consumption_kw ASC, source_file ASC) AS rn
    FROM late_readings
    WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
), upd AS (
    SELECT u.site_id, u.reading_ts, u.consumption_kw, u.ingested_at, u.source_file,
           CAST(year(u.reading_ts) AS INTEGER) AS year,
           CAST(month(u.reading_ts) AS INTEGER) AS month,
           CAST(day(u.reading_ts) AS INTEGER) AS day,
           s.site_type, s.region, s.base_load_kw, s.install_date, u.voltage_v, u.quality_code
    FROM upd_ranked u LEFT JOIN site_reference s ON u.site_id = s.site_id
    WHERE u.rn = 1
), merged AS (
    SELECT t.*, CAST(NULL AS DOUBLE) AS voltage_v, CAST(NULL AS VARCHAR) AS quality_code
    FROM silver t
    WHERE NOT EXISTS (SELECT 1 FROM upd WHERE upd.site_id = t.site_id AND upd.reading_ts = t.reading_ts)
    UNION ALL
    SELECT * FROM upd
), hourly AS (
    SELECT site_id, site_type, region, date_trunc('hour', reading_ts) AS reading_hour,
           avg(consumption_kw) AS avg_consumption_kw,
           max(consumption_kw) AS peak_consumption_kw,
           count(*) AS nb_readings
    FROM merged
    GROUP BY site_id, site_type, region, date_trunc('hour', reading_ts)
)
SELECT site_id, site_type, region, reading_hour, avg_consumption_kw,
       peak_consumption_kw, nb_readings,
       CAST(hour(reading_hour) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(reading_hour) + 1 AS INTEGER) AS day_of_week,
       lag(avg_consumption_kw, 1) OVER w AS lag_1h,
       lag(avg_consumption_kw, 24) OVER w AS lag_24h,
       avg(avg_consumption_kw) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_avg_24h
FROM hourly
WINDOW w AS (PARTITION BY site_id
             ORDER BY reading_hour, site_type ASC NULLS FIRST, region ASC NULLS FIRST)
