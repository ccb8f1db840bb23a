-- Sites with invalid readings: rows, invalid rows, share.
SELECT site_id, count(*) AS nb_rows,
       count(*) FILTER (WHERE NOT coalesce(consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500, false)) AS nb_invalid,
       (count(*) FILTER (WHERE NOT coalesce(consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500, false)))::DOUBLE / count(*) AS invalid_share
FROM meter_readings GROUP BY site_id
HAVING count(*) FILTER (WHERE NOT coalesce(consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500, false)) >= 1
