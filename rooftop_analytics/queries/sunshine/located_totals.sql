-- The annual totals that have a value and a valid point.
-- uses: site_annual_ghi, points_to_cells
SELECT site_id, year, latitude, longitude, ghi, geohash_4 AS geohash, geohash_12
FROM site_annual_ghi JOIN points_to_cells USING (site_id)
WHERE ghi IS NOT NULL AND geohash_4 IS NOT NULL
