-- uses: located_planes, cell_mean_ghi
SELECT bldg_fid, year, zip, gid, city, state, 'United States' AS country, COLUMNS('_m2$'), the_geom_4326,
       round(area, 3) AS dev_area, round(area * avg_ghi / 1e9, 2) AS solar_power,
       round(avg_ghi::DECIMAL(28, 8), 2)::DOUBLE AS avg_ghi
FROM located_planes LEFT JOIN cell_mean_ghi USING (geohash)
