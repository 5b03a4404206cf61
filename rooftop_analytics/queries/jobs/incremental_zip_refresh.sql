-- uses: rooftop_upsert, zip_cells, cell_year_mean_ghi
WITH totals AS (
    SELECT year, zip, city, state, 'United States' AS country, sum(footprint_m2) AS tot_footprint_m2,
           sum(flatarea_m2) AS tot_flatarea_m2, sum(slopearea_m2) AS tot_slopearea_m2,
           sum(flatarea_m2) + sum(slopearea_m2) AS tot_developable_area, count(*) AS n_planes
    FROM rooftop_upsert
    GROUP BY ALL
)
SELECT z.geohash, t.* EXCLUDE (n_planes), tot_developable_area * avg_ghi / 1e9 AS solar_power, avg_ghi, n_planes
FROM totals t
LEFT JOIN zip_cells z ON z.zip = $padded(t.zip)
LEFT JOIN cell_year_mean_ghi c ON c.geohash = z.geohash AND c.year = t.year
