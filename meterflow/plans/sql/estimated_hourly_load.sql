-- Every hour of each site: measured, on a line across short gaps, or usual for the hour and kind of day.
WITH kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM meter_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY site_id, reading_ts
), hourly AS (
    SELECT site_id, date_trunc('hour', reading_ts) AS reading_hour,
           avg(consumption_kw) AS avg_consumption_kw,
           max(consumption_kw) AS peak_consumption_kw,
           count(*) AS nb_readings
    FROM kept GROUP BY 1, 2
), bounds AS (
    SELECT site_id, min(reading_hour) AS first_hour, max(reading_hour) AS last_hour
    FROM hourly GROUP BY site_id
), grid AS (
    SELECT b.site_id, g.reading_hour
    FROM bounds b, LATERAL (
        SELECT unnest(generate_series(b.first_hour, b.last_hour, INTERVAL 1 HOUR)) AS reading_hour) g
), filled AS (
    SELECT g.site_id, g.reading_hour, h.avg_consumption_kw, h.peak_consumption_kw,
           CAST(coalesce(h.nb_readings, 0) AS BIGINT) AS nb_readings
    FROM grid g LEFT JOIN hourly h ON g.site_id = h.site_id AND g.reading_hour = h.reading_hour
), around AS (
    SELECT *, isodow(reading_hour) > 5 AS weekend, epoch(reading_hour) AS second,
           last_value(CASE WHEN nb_readings > 0 THEN epoch(reading_hour) END IGNORE NULLS) OVER before AS at0,
           last_value(avg_consumption_kw IGNORE NULLS) OVER before AS kw0,
           first_value(CASE WHEN nb_readings > 0 THEN epoch(reading_hour) END IGNORE NULLS) OVER after AS at1,
           first_value(avg_consumption_kw IGNORE NULLS) OVER after AS kw1
    FROM filled
    WINDOW before AS (PARTITION BY site_id ORDER BY reading_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           after AS (PARTITION BY site_id ORDER BY reading_hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), usual AS (
    SELECT site_id, hour(reading_hour) AS h, isodow(reading_hour) > 5 AS weekend, avg(avg_consumption_kw) AS usual_kw
    FROM filled WHERE nb_readings > 0 GROUP BY ALL
), lined AS (
    SELECT a.*, usual_kw, kw0 + (kw1 - kw0) * (second - at0) / (at1 - at0) AS line
    FROM around a LEFT JOIN usual u ON a.site_id = u.site_id AND hour(a.reading_hour) = u.h AND a.weekend = u.weekend
)
SELECT site_id, reading_hour,
       CASE WHEN nb_readings > 0 THEN avg_consumption_kw
            WHEN at1 - at0 <= 4 * 3600 THEN line ELSE coalesce(usual_kw, line) END AS load_kw,
       CASE WHEN nb_readings > 0 THEN 'OK' ELSE 'EST' END AS quality_code
FROM lined
