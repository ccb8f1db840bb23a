-- Per UTC reading date: rows, keys, exact repeats, repeated and conflicting keys.
WITH keys AS (
    SELECT CAST(reading_ts AS DATE) AS reading_date, site_id, reading_ts,
           count(*) AS n,
           count(DISTINCT CASE WHEN consumption_kw IS NULL THEN 'null'
                               WHEN isnan(consumption_kw) THEN 'nan'
                               ELSE CAST(consumption_kw AS VARCHAR) END) AS n_values
    FROM meter_readings GROUP BY 1, 2, 3
), whole AS (
    SELECT CAST(reading_ts AS DATE) AS reading_date, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM meter_readings) GROUP BY 1
)
SELECT k.reading_date, CAST(sum(k.n) AS BIGINT) AS nb_rows, count(*) AS nb_keys,
       CAST(sum(k.n) - any_value(w.n_distinct) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE k.n > 1) AS repeated_keys,
       count(*) FILTER (WHERE k.n_values > 1) AS conflicting_keys
FROM keys k JOIN whole w ON k.reading_date = w.reading_date
GROUP BY k.reading_date
