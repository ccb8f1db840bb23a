-- Quality codes of the late batch (upper-cased, trimmed) per UTC reading date.
WITH per_code AS (
    SELECT CAST(reading_ts AS DATE) AS reading_date, upper(trim(quality_code)) AS quality_code,
           count(*) AS nb_rows
    FROM late_readings GROUP BY 1, 2
)
SELECT reading_date, quality_code, nb_rows,
       nb_rows::DOUBLE / sum(nb_rows) OVER (PARTITION BY reading_date) AS share
FROM per_code
