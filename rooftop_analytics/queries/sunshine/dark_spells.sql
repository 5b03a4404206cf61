-- uses: daily_samples
WITH dark AS (
    SELECT *, day - (row_number() OVER (PARTITION BY site_id ORDER BY day))::INT AS spell
    FROM daily_samples
    WHERE year(day) = year AND value >= 0 AND value < 1500
)
SELECT site_id, min(day) AS first_day, count(*)::INT AS n_days, sum(value) AS ghi
FROM dark
GROUP BY site_id, spell
HAVING count(*) >= 3
