-- Every distinct registered site with each of the 336 hours from 2026-03-02 UTC.
SELECT s.site_id, g.reading_hour
FROM (SELECT DISTINCT site_id FROM site_reference) s,
     (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00',
                                    TIMESTAMPTZ '2026-03-15 23:00:00+00',
                                    INTERVAL 1 HOUR)) AS reading_hour) g
