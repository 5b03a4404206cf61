-- The rows of monthly_ghi_forecast, without the forecast.
-- uses: plausible_days, points_to_cells
WITH days AS (
    SELECT geohash_4 AS geohash, year, month, value
    FROM plausible_days JOIN points_to_cells USING (site_id)
    WHERE geohash_4 IS NOT NULL
)
SELECT geohash, month, avg(value) FILTER (year = 2014) AS actual_ghi, avg(value) FILTER (year = 2013) AS last_year_ghi
FROM (SELECT DISTINCT geohash, unnest(range(1, 13))::INT AS month FROM days WHERE year < 2014)
LEFT JOIN days USING (geohash, month)
GROUP BY ALL
