-- One valid reading per (site_id, reading_ts): the last ingested
-- (ties: smallest value, then source_file).
WITH valid AS (SELECT * FROM meter_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, reading_ts
        ORDER BY ingested_at DESC, consumption_kw ASC, source_file ASC) AS rn
    FROM valid
)
SELECT site_id, reading_ts, consumption_kw, ingested_at, source_file FROM ranked WHERE rn = 1
