-- uses: zip_area_totals, zip_cells, located_totals
WITH means AS (
    SELECT left(geohash_12, n) AS cell, year, avg(ghi) AS avg_ghi
    FROM (SELECT *, unnest([2, 3, 4, 5, 6]) AS n FROM located_totals)
    GROUP BY ALL
), estimates AS (
    SELECT n, t.year, cell, tot_flatarea_m2 + tot_slopearea_m2 AS area, area * avg_ghi / 1e9 AS power
    FROM (SELECT *, unnest([2, 3, 4, 5, 6]) AS n FROM zip_area_totals) t
    LEFT JOIN zip_cells z ON z.zip = $padded(t.zip)
    LEFT JOIN means m ON m.cell = left(geohash_6, n) AND m.year = t.year
)
SELECT n AS cell_precision, year, count(*) AS n_groups, count(power) AS n_estimated,
       count(DISTINCT cell) FILTER (power IS NOT NULL) AS n_cells,
       sum(area) FILTER (power IS NOT NULL) AS estimated_area, sum(power) AS solar_power
FROM estimates
GROUP BY ALL
