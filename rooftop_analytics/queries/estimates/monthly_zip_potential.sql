-- uses: zip_potential, daily_samples, located_totals, cell_year_mean_ghi
WITH sums AS (
    SELECT geohash, year, if(year(day) = year, month(day), 12)::INT AS month, sum(value) AS total
    FROM daily_samples JOIN located_totals USING (site_id, year)
    GROUP BY ALL
)
SELECT year, zip, city, state, month, coalesce(total, 0) / n_sites AS avg_ghi,
       tot_developable_area * (coalesce(total, 0) / n_sites) / 1e9 AS solar_power
FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM zip_potential WHERE solar_power IS NOT NULL)
JOIN cell_year_mean_ghi USING (geohash, year)
LEFT JOIN sums USING (geohash, year, month)
