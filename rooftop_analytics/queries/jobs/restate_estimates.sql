-- uses: zip_potential, matrix_merge, points_to_cells, usable_headers
WITH cells AS (
    SELECT geohash_4 AS geohash, year, count_if(n_applied > 0)::BIGINT AS n_sites, sum(n_applied)::BIGINT AS n_samples,
           avg(list_sum(ghi_raw)::DOUBLE / psm_scale_factor) AS new_avg_ghi
    FROM matrix_merge JOIN points_to_cells USING (site_id) LEFT JOIN usable_headers USING (year)
    GROUP BY ALL
)
SELECT year, zip, city, state, geohash, n_sites, n_samples, avg_ghi AS old_avg_ghi, new_avg_ghi,
       solar_power AS old_power, tot_developable_area * new_avg_ghi / 1e9 AS new_power
FROM zip_potential JOIN cells USING (geohash, year)
WHERE n_sites > 0
