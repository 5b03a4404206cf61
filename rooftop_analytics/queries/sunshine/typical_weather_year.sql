-- uses: daily_samples
WITH candidates AS (
    SELECT site_id, year, month(day)::INT AS month, day, value
    FROM daily_samples
    WHERE year(day) = year AND NOT (month(day) = 2 AND dayofmonth(day) = 29) AND value BETWEEN 0 AND 10000
    QUALIFY count(*) OVER (PARTITION BY site_id, year, month) = dayofmonth(last_day(make_date(2001, month, 1)))
), gaps AS (
    SELECT *, abs(cume_dist() OVER (PARTITION BY site_id, month, year ORDER BY value)
                  - cume_dist() OVER (PARTITION BY site_id, month ORDER BY value)) AS gap
    FROM candidates
)
SELECT site_id, month, (count(*) OVER (PARTITION BY site_id, month))::INT AS n_years, year, avg(gap) AS distance,
       list(value ORDER BY day) AS daily_ghi, sum(value) AS ghi
FROM gaps
GROUP BY site_id, month, year
QUALIFY row_number() OVER (PARTITION BY site_id, month ORDER BY round(avg(gap), 9), year) = 1
