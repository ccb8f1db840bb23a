-- The latest version of every site in uniform spelling.
WITH versions AS (
    SELECT DISTINCT upper(trim(site_id)) AS site_id, nullif(nfc_normalize(lower(trim(site_type))), '') AS site_type,
           nullif(nfc_normalize(lower(trim(region))), '') AS region, base_load_kw, install_date
    FROM site_reference
)
SELECT DISTINCT ON (site_id) *, count(*) OVER (PARTITION BY site_id) AS nb_versions
FROM versions
ORDER BY site_id, install_date DESC NULLS LAST, site_type NULLS LAST, region NULLS LAST, base_load_kw NULLS LAST
