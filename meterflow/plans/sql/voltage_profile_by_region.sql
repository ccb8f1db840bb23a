-- Late-batch supply voltage per region and UTC date; a site listed in several
-- regions counts in each, unknown sites form the NULL region.
SELECT s.region, CAST(l.reading_ts AS DATE) AS reading_date,
       count(*) AS nb_rows,
       count(*) FILTER (WHERE l.voltage_v IS NULL) AS nb_without_voltage,
       avg(l.voltage_v) AS mean_voltage_v,
       min(l.voltage_v) AS min_voltage_v,
       max(l.voltage_v) AS max_voltage_v
FROM late_readings l LEFT JOIN (SELECT site_id, region FROM site_reference) s ON l.site_id = s.site_id
GROUP BY 1, 2
