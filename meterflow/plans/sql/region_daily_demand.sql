-- Energy, peak hour and reporting sites per region and UTC date.
WITH kept AS (
    SELECT site_id, reading_ts, min(consumption_kw) AS consumption_kw
    FROM meter_readings
    WHERE NOT isnan(consumption_kw) AND consumption_kw >= 0 AND consumption_kw < 500
    GROUP BY site_id, reading_ts
), hourly AS (
    SELECT k.site_id, s.site_type, s.region, date_trunc('hour', reading_ts) AS reading_hour,
           avg(consumption_kw) AS kw
    FROM kept k LEFT JOIN site_reference s ON k.site_id = s.site_id
    GROUP BY ALL
), loads AS (
    SELECT region, reading_hour, sum(kw) AS kw FROM hourly GROUP BY ALL
), days AS (
    SELECT region, CAST(reading_hour AS DATE) AS reading_date, sum(kw) AS energy_kwh,
           first(reading_hour ORDER BY kw DESC, reading_hour) AS peak_hour, max(kw) AS peak_load_kw
    FROM loads GROUP BY ALL
), sites AS (
    SELECT region, CAST(reading_hour AS DATE) AS reading_date, count(DISTINCT site_id) AS nb_sites
    FROM hourly GROUP BY ALL
)
SELECT d.region, d.reading_date, energy_kwh, peak_hour, peak_load_kw, nb_sites
FROM days d JOIN sites s ON d.region IS NOT DISTINCT FROM s.region AND d.reading_date = s.reading_date
