-- The exact figures that sampled_market_size estimates.
-- uses: located_planes, cell_year_mean_ghi
SELECT state, count(*) AS n, sum(area) AS area, sum(area * coalesce(avg_ghi, 0)) / 1e9 AS power
FROM located_planes LEFT JOIN cell_year_mean_ghi USING (geohash, year)
WHERE area > 0 AND isfinite(area)
GROUP BY state
