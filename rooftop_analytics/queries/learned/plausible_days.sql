-- The samples that are physically possible and fall within their year.
-- uses: daily_samples
SELECT site_id, year, month(day)::INT AS month, value
FROM daily_samples
WHERE value BETWEEN 0 AND 10000 AND year(day) = year
