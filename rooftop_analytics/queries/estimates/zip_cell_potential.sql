-- uses: zip_cell_energy
SELECT geohash, year, zip, city, state, 'United States' AS country, COLUMNS('^tot_'),
       round(area, 3) AS tot_developable_area, round(energy, 2) AS solar_power,
       round(avg_ghi::DECIMAL(28, 8), 2)::DOUBLE AS avg_ghi
FROM zip_cell_energy
