-- Share of invalid raw readings per UTC reading date.
SELECT CAST(reading_ts AS DATE) AS reading_date, count(*) AS nb_rows,
       count(*) FILTER (WHERE NOT coalesce(consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500, false)) AS nb_invalid,
       (count(*) FILTER (WHERE NOT coalesce(consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500, false)))::DOUBLE / count(*) AS invalid_share
FROM meter_readings GROUP BY 1
