-- uses: cell_year_mean_ghi
SELECT geohash, count(*)::INT AS n_years, avg(avg_ghi) AS mean_ghi, stddev_samp(avg_ghi) AS stddev_ghi,
       regr_slope(avg_ghi, year) AS slope_per_year
FROM cell_year_mean_ghi
GROUP BY geohash
HAVING count(*) >= 3
