-- The ten sites with the most raw rows, ranked, with their share of all rows.
WITH counts AS (SELECT site_id, count(*) AS nb_rows FROM meter_readings GROUP BY site_id),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY nb_rows DESC, site_id ASC) AS INTEGER) AS rank,
           site_id, nb_rows,
           nb_rows::DOUBLE / (SELECT count(*) FROM meter_readings) AS share
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
