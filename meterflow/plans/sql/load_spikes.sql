-- Readings above five times the site's median at that UTC hour of day.
WITH kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM meter_readings
    WHERE NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY site_id, reading_ts
), usual AS (
    SELECT site_id, hour(reading_ts) AS h, quantile_disc(consumption_kw, 0.5) AS usual_kw
    FROM kept GROUP BY ALL
)
SELECT k.site_id, reading_ts, consumption_kw, usual_kw, consumption_kw / usual_kw AS ratio
FROM kept k JOIN usual u ON k.site_id = u.site_id AND hour(k.reading_ts) = u.h
WHERE usual_kw > 0 AND consumption_kw > 5 * usual_kw
