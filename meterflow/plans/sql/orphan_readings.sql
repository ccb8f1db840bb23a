-- Readings whose exact site id is not in the site reference, per site id.
SELECT site_id, count(*) AS nb_rows, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM meter_readings
WHERE site_id NOT IN (SELECT site_id FROM site_reference)
GROUP BY site_id
