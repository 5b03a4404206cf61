-- The years from 2005 up to the first whose matrix fails its check.
-- uses: usable_headers
WITH checked AS (
    SELECT year,
           year IN (SELECT year FROM usable_headers)
           AND (SELECT count(*) FROM ghi_matrix m WHERE m.year = y.year) = (SELECT count(*) FROM sites) AS passed
    FROM range(2005, 2015) y(year)
)
SELECT year::INT AS year FROM checked QUALIFY bool_and(passed) OVER (ORDER BY year)
