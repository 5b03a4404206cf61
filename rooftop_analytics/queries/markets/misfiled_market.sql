-- uses: located_planes, outline_vertices, cell_mean_ghi
WITH latest AS MATERIALIZED (
    FROM located_planes WHERE is_current QUALIFY folder = max(folder) OVER (PARTITION BY survey_area)
), edges AS MATERIALIZED (
    SELECT b.zip, v.* EXCLUDE (wkt), max(if(is_shell, path_id, 0)) OVER (PARTITION BY b.zip ORDER BY path_id) AS piece
    FROM zip_boundaries b JOIN outline_vertices v ON wkt = the_geom_4326
    WHERE kind LIKE '%POLYGON' AND next_x IS NOT NULL
), nearby AS MATERIALIZED (
    SELECT gid, longitude AS px, latitude AS py, box.zip
    FROM latest, (SELECT zip, min(x) AS x1, max(x) AS x2, min(y) AS y1, max(y) AS y2 FROM edges GROUP BY zip) box
    WHERE longitude BETWEEN x1 AND x2 AND latitude BETWEEN y1 AND y2
), rings AS (
    SELECT gid, zip, piece, is_shell,
           bool_or((next_x - x) * (py - y) = (next_y - y) * (px - x)
                   AND (px - x) * (px - next_x) <= 0 AND (py - y) * (py - next_y) <= 0) AS touches,
           count_if((y > py) != (next_y > py) AND px < x + (py - y) * (next_x - x) / (next_y - y)) % 2 = 1 AS encloses
    FROM nearby JOIN edges USING (zip)
    GROUP BY gid, zip, piece, path_id, is_shell
), located AS (
    SELECT gid, min(zip) AS located_zip
    FROM (SELECT gid, zip FROM rings GROUP BY gid, zip, piece HAVING bool_or(touches) OR bool_and(encloses = is_shell))
    GROUP BY gid
)
SELECT padded_zip AS filed_zip, located_zip, count(*) AS n_planes, sum(area) AS dev_area,
       sum(area * avg_ghi / 1e9) AS solar_power
FROM latest LEFT JOIN located USING (gid) LEFT JOIN cell_mean_ghi USING (geohash)
GROUP BY ALL
