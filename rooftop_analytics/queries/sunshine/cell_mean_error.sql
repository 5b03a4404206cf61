-- uses: located_totals
WITH totals AS MATERIALIZED (
    SELECT *, left(geohash_12, n) AS cell FROM (SELECT *, unnest([2, 3, 4, 5, 6]) AS n FROM located_totals)
), errors AS (
    SELECT a.n, avg(b.ghi) - a.ghi AS error
    FROM totals a LEFT JOIN totals b ON b.cell = a.cell AND b.year = a.year AND b.site_id <> a.site_id
    GROUP BY a.n, a.site_id, a.year, a.ghi
)
SELECT n AS cell_precision, count(*) AS n_totals, count(error) AS n_tested,
       avg(abs(error)) AS mean_error, sqrt(avg(error * error)) AS rms_error
FROM errors
GROUP BY n
