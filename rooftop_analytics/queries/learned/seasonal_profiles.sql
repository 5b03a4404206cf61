-- The rows of solar_climate_zones, without the zone.
-- uses: plausible_days
SELECT site_id, list(mean ORDER BY month) AS profile
FROM (SELECT site_id, month, avg(value) AS mean FROM plausible_days GROUP BY ALL)
GROUP BY site_id
HAVING count(*) = 12
