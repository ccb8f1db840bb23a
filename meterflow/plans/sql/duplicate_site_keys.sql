-- Site ids listed more than once, with the number of distinct attribute sets.
SELECT site_id, count(*) AS nb_rows,
       count(DISTINCT (site_type, region, base_load_kw, install_date)) AS nb_versions
FROM site_reference GROUP BY site_id HAVING count(*) > 1
