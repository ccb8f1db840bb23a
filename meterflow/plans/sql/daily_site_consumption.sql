-- Daily mean, peak and count of silver rows per site and attributes.
WITH valid AS (
    SELECT * FROM meter_readings
    WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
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
)
SELECT site_id, site_type, region, CAST(reading_ts AS DATE) AS reading_date,
       avg(consumption_kw) AS avg_consumption_kw, max(consumption_kw) AS peak_consumption_kw,
       count(*) AS nb_readings
FROM silver GROUP BY 1, 2, 3, 4
