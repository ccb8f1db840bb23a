-- Distinct registered sites per site type and region.
SELECT site_type, region, count(DISTINCT site_id) AS nb_sites
FROM site_reference GROUP BY 1, 2
