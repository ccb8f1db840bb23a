-- Keys whose lowest valid value differs from the latest one (ties: smallest).
WITH valid AS (SELECT * FROM meter_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500),
latest AS (
    SELECT site_id, reading_ts, consumption_kw,
           row_number() OVER (PARTITION BY site_id, reading_ts
                              ORDER BY ingested_at DESC, consumption_kw ASC) AS rn
    FROM valid
), agg AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS lowest_kw, count(*) AS nb_rows
    FROM valid GROUP BY site_id, reading_ts
)
SELECT a.site_id, a.reading_ts, a.lowest_kw, l.consumption_kw AS latest_kw, a.nb_rows
FROM agg a JOIN latest l ON a.site_id = l.site_id AND a.reading_ts = l.reading_ts AND l.rn = 1
WHERE a.lowest_kw <> l.consumption_kw
