-- The site dimension, unchanged.
SELECT site_id, site_type, region, base_load_kw, install_date
FROM site_reference
