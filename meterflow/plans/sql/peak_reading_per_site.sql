-- Each site's greatest kept value and the earliest time it occurred.
WITH kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM meter_readings WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY site_id, reading_ts
), peaks AS (SELECT site_id, max(consumption_kw) AS peak FROM kept GROUP BY site_id)
SELECT k.site_id, min(k.reading_ts) AS peak_ts, any_value(p.peak) AS peak_consumption_kw
FROM kept k JOIN peaks p ON k.site_id = p.site_id AND k.consumption_kw = p.peak
GROUP BY k.site_id
