-- uses: cell_year_mean_ghi
SELECT geohash, year, n_sites, avg_ghi FROM cell_year_mean_ghi
