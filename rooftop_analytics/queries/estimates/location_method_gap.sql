-- uses: zip_potential, zip_cell_energy
SELECT z.year, z.zip, z.city, z.state, sum(n_planes)::BIGINT AS n_planes, count(c.geohash) AS n_cells,
       coalesce(sum(n_planes) FILTER (c.geohash IS DISTINCT FROM z.geohash), 0)::BIGINT AS n_moved,
       solar_power AS power_by_zip, sum(energy) AS power_by_outline,
       sum(energy) / nullif(solar_power, 0) AS ratio
FROM zip_potential z
JOIN zip_cell_energy c ON (z.year, z.zip, z.city, z.state) IS NOT DISTINCT FROM (c.year, c.zip, c.city, c.state)
GROUP BY z.year, z.zip, z.city, z.state, solar_power
