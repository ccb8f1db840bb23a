-- Per site and UTC date of silver rows: mean, peak, mean over peak, and the
-- first hour reaching the peak.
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
), days AS (
    SELECT site_id, CAST(reading_ts AS DATE) AS reading_date,
           avg(consumption_kw) AS avg_consumption_kw, max(consumption_kw) AS peak_consumption_kw
    FROM silver GROUP BY 1, 2
), peak_hours AS (
    SELECT s.site_id, CAST(s.reading_ts AS DATE) AS reading_date,
           min(date_trunc('hour', s.reading_ts)) AS peak_hour
    FROM silver s JOIN days d
      ON s.site_id = d.site_id AND CAST(s.reading_ts AS DATE) = d.reading_date
     AND s.consumption_kw = d.peak_consumption_kw
    GROUP BY 1, 2
)
SELECT d.site_id, d.reading_date, d.avg_consumption_kw, d.peak_consumption_kw,
       CASE WHEN d.peak_consumption_kw > 0 THEN d.avg_consumption_kw / d.peak_consumption_kw END AS load_factor,
       p.peak_hour
FROM days d JOIN peak_hours p ON d.site_id = p.site_id AND d.reading_date = p.reading_date
