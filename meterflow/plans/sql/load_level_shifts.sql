-- Per site, the cut of its relative hourly load into two levels with the smallest squared deviations.
WITH valid AS (
    SELECT * FROM meter_readings
    WHERE consumption_kw IS NOT NULL AND NOT isnan(consumption_kw)
      AND consumption_kw >= 0 AND consumption_kw < 500
), kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM valid GROUP BY site_id, reading_ts
), silver AS (
    SELECT k.*, s.site_type, s.region
    FROM kept k LEFT JOIN site_reference s ON k.site_id = s.site_id
), hourly AS (
    SELECT site_id, site_type, region, date_trunc('hour', reading_ts) AS reading_hour,
           avg(consumption_kw) AS avg_consumption_kw,
           max(consumption_kw) AS peak_consumption_kw,
           count(*) AS nb_readings
    FROM silver
    GROUP BY site_id, site_type, region, date_trunc('hour', reading_ts)
), sites AS (
    SELECT site_id, avg(avg_consumption_kw) AS mean_kw FROM hourly GROUP BY site_id
    HAVING count(DISTINCT (coalesce(site_type, '?'), coalesce(region, '?'))) = 1 AND mean_kw > 0
), scaled AS (
    SELECT h.site_id, reading_hour, lower(trim(site_type)) AS kind, avg_consumption_kw / mean_kw AS scaled
    FROM hourly h JOIN sites s ON h.site_id = s.site_id
), relative AS (
    SELECT site_id, reading_hour, scaled / usual AS relative FROM (
        SELECT *, avg(scaled) OVER (PARTITION BY reading_hour, kind) AS usual FROM scaled) WHERE usual > 0
), placed AS (
    SELECT *, row_number() OVER hours AS k, count(*) OVER (PARTITION BY site_id) AS n
    FROM relative WINDOW hours AS (PARTITION BY site_id ORDER BY reading_hour)
), cuts AS (
    SELECT site_id, reading_hour AS shift_hour,
           var_pop(relative) OVER (PARTITION BY site_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * (k - 1)
           + var_pop(relative) OVER (PARTITION BY site_id ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) * (n - k + 1)
             AS deviations, k, n
    FROM placed WHERE n >= 96
), best AS (
    SELECT DISTINCT ON (site_id) site_id, shift_hour FROM cuts WHERE k > 48 AND n - k + 1 >= 48
    ORDER BY site_id, deviations, shift_hour
), levels AS (
    SELECT r.site_id, shift_hour, median(relative) FILTER (reading_hour < shift_hour) AS level_before,
           median(relative) FILTER (reading_hour >= shift_hour) AS level_after
    FROM relative r JOIN best b ON r.site_id = b.site_id GROUP BY ALL
)
SELECT *, greatest(level_before, level_after) > 1.5 * least(level_before, level_after) AS is_shift FROM levels
