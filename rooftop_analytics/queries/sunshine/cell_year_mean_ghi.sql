-- uses: located_totals, cell_mean_ghi
SELECT geohash, year, count(*) AS n_sites, avg(ghi) AS avg_ghi, any_value(c.avg_ghi) AS all_years_ghi
FROM located_totals JOIN cell_mean_ghi c USING (geohash)
GROUP BY geohash, year
