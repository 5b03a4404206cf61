-- Centroid, lower corner and area of every distinct readable outline.
-- uses: outline_vertices
WITH edges AS (
    SELECT *, ((x - x0) * (next_y - y0) - (next_x - x0) * (y - y0)) / 2 AS triangle,
           sqrt(pow(next_x - x, 2) + pow(next_y - y, 2)) AS length
    FROM outline_vertices
), paths AS (
    SELECT outline_id, any_value(wkt) AS wkt, kind,
           abs(sum(triangle)) > 3e-16 * max(greatest(abs(x), abs(y))) * sum(length) AS exceeds_rounding,
           if(kind LIKE '%POLYGON' AND exceeds_rounding, if(is_shell, 1, -1) * abs(sum(triangle)), 0) AS area,
           x0 + sum(triangle * (x - x0 + (next_x - x0))) / nullif(3 * sum(triangle), 0) AS area_x,
           y0 + sum(triangle * (y - y0 + (next_y - y0))) / nullif(3 * sum(triangle), 0) AS area_y,
           if(kind LIKE '%POINT', 0, sum(length)) AS path_length,
           sum(length * (x + next_x) / 2) AS length_x, sum(length * (y + next_y) / 2) AS length_y,
           count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y, min(x) AS west, min(y) AS south
    FROM edges
    GROUP BY outline_id, path_id, kind, is_shell, x0, y0
)
SELECT any_value(wkt) AS wkt, kind, sum(area) AS area_deg2, min(south) AS south, min(west) AS west,
       coalesce(sum(area * area_y) / nullif(sum(area), 0), sum(length_y) / nullif(sum(path_length), 0),
                sum(sum_y) / sum(n)) AS latitude,
       coalesce(sum(area * area_x) / nullif(sum(area), 0), sum(length_x) / nullif(sum(path_length), 0),
                sum(sum_x) / sum(n)) AS longitude
FROM paths
GROUP BY outline_id, kind
