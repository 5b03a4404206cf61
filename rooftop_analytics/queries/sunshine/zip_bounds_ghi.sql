-- uses: located_totals
SELECT zip, year, count(*) AS n_sites, avg(ghi) AS avg_ghi, min(ghi) AS min_ghi, max(ghi) AS max_ghi
FROM zip_directory JOIN located_totals ON latitude BETWEEN bounds_south AND bounds_north
WHERE NOT (isnan(bounds_south) OR isnan(bounds_north) OR isnan(bounds_west) OR isnan(bounds_east))
  AND CASE WHEN bounds_west <= bounds_east THEN longitude BETWEEN bounds_west AND bounds_east
           ELSE longitude >= bounds_west OR longitude <= bounds_east END
GROUP BY zip, year
