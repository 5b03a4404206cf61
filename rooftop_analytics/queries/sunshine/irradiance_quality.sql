-- uses: scaled_matrix, daily_samples
WITH labelled AS (
    SELECT *, step - row_number() OVER (PARTITION BY site_id, year, raw ORDER BY step) AS run
    FROM daily_samples
), runs AS (
    SELECT site_id, year, value, count(*) AS n FROM labelled GROUP BY site_id, year, value, run
)
SELECT site_id, year,
       coalesce(sum(n) FILTER (value IS NULL), 0)::INT AS n_missing,
       coalesce(sum(n) FILTER (value < 0), 0)::INT AS n_negative,
       coalesce(sum(n) FILTER (value > 10000), 0)::INT AS n_too_high,
       coalesce(sum(n) FILTER (value BETWEEN 0 AND 10000), 0)::INT AS n_good,
       coalesce(max(n) FILTER (value IS NULL), 0)::INT AS longest_gap,
       coalesce(max(n) FILTER (value IS NOT NULL), 0)::INT AS longest_stuck
FROM scaled_matrix LEFT JOIN runs USING (site_id, year)
GROUP BY site_id, year
