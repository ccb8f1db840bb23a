-- Per site: kept readings whose latest valid late value differs, and the change in kW.
WITH kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS old_kw
    FROM meter_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500 GROUP BY site_id, reading_ts
), upd AS (
    SELECT site_id, reading_ts, consumption_kw AS new_kw, row_number() OVER (
        PARTITION BY site_id, reading_ts
        ORDER BY ingested_at DESC, consumption_kw ASC, source_file ASC) AS rn
    FROM late_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
)
SELECT k.site_id, count(*) AS nb_corrected, avg(abs(u.new_kw - k.old_kw)) AS mean_abs_change_kw,
       max(abs(u.new_kw - k.old_kw)) AS max_abs_change_kw
FROM kept k JOIN upd u ON k.site_id = u.site_id AND k.reading_ts = u.reading_ts AND u.rn = 1
WHERE u.new_kw <> k.old_kw
GROUP BY k.site_id
