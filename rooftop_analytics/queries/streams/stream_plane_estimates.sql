-- uses: located_planes, cell_year_mean_ghi
SELECT gid, year, delivered_at, geohash, area AS dev_area, avg_ghi, area * avg_ghi / 1e9 AS solar_power
FROM (SELECT DISTINCT * EXCLUDE (row_id, is_current) FROM located_planes)
LEFT JOIN cell_year_mean_ghi USING (geohash, year)
