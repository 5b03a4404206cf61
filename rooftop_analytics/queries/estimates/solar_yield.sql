-- uses: zip_cells, cell_year_mean_ghi
SELECT gid, p.year, flatarea_m2 + slopearea_m2 AS dev_area, avg_ghi, dev_area * avg_ghi / 1e9 AS solar_power
FROM rooftop_planes p
LEFT JOIN zip_cells z ON z.zip = $padded(p.zip)
LEFT JOIN cell_year_mean_ghi c ON c.geohash = z.geohash AND c.year = p.year
