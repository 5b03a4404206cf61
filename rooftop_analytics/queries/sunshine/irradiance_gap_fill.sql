-- uses: scaled_matrix, daily_samples
WITH checked AS (
    SELECT site_id, year, step, CASE WHEN value BETWEEN 0 AND 10000 THEN {'step': step, 'ghi': value} END AS good
    FROM daily_samples
), flanked AS (
    SELECT *,
           last_value(good IGNORE NULLS) OVER (PARTITION BY site_id, year ORDER BY step) AS a,
           last_value(good IGNORE NULLS) OVER (PARTITION BY site_id, year ORDER BY step DESC) AS b
    FROM checked
), repaired AS (
    SELECT site_id, year, good.ghi AS original,
           coalesce(a.ghi + (b.ghi - a.ghi) * (step - a.step) / nullif(b.step - a.step, 0), a.ghi, b.ghi) AS ghi
    FROM flanked
)
SELECT site_id, year, (count(ghi) - count(original))::INT AS n_filled,
       sum(original) AS ghi_good, sum(ghi) AS ghi_filled
FROM scaled_matrix LEFT JOIN repaired USING (site_id, year)
GROUP BY site_id, year
