-- uses: zip_area_totals, zip_cells, cell_year_mean_ghi
SELECT z.geohash, t.*, avg_ghi
FROM zip_area_totals t
LEFT JOIN zip_cells z ON z.zip = $padded(t.zip)
LEFT JOIN cell_year_mean_ghi c ON c.geohash = z.geohash AND c.year = t.year
