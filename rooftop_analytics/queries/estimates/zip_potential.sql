-- uses: cell_year_join
SELECT geohash, year, zip, city, state, 'United States' AS country, COLUMNS('^tot_'),
       tot_flatarea_m2 + tot_slopearea_m2 AS tot_developable_area,
       tot_developable_area * avg_ghi / 1e9 AS solar_power, avg_ghi
FROM cell_year_join
