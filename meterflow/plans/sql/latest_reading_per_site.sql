-- Last kept reading per site and the last arrival of any of its rows.
WITH kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM meter_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY site_id, reading_ts
), last AS (SELECT site_id, max(reading_ts) AS last_reading_ts FROM kept GROUP BY site_id),
arrivals AS (SELECT site_id, max(ingested_at) AS last_ingested_at FROM meter_readings GROUP BY site_id)
SELECT l.site_id, l.last_reading_ts, k.consumption_kw AS last_kw, a.last_ingested_at
FROM last l
JOIN kept k ON k.site_id = l.site_id AND k.reading_ts = l.last_reading_ts
JOIN arrivals a ON a.site_id = l.site_id
