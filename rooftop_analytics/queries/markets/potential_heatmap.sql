-- uses: located_planes, cell_year_mean_ghi
SELECT year, left(anchor_cell, n) AS geohash, n AS cell_precision, count(*) AS n_planes,
       sum(area) AS dev_area, sum(area * avg_ghi / 1e9) AS solar_power
FROM (SELECT *, unnest([4, 5, 6, 7]) AS n FROM located_planes WHERE anchor_cell IS NOT NULL)
LEFT JOIN cell_year_mean_ghi USING (geohash, year)
GROUP BY 1, 2, 3
