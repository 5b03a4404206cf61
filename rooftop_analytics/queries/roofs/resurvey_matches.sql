-- uses: located_planes
WITH successions AS (
    SELECT folder, lag(folder) OVER (PARTITION BY survey_area ORDER BY folder) AS prev_folder
    FROM (SELECT DISTINCT folder, survey_area FROM located_planes WHERE is_current)
), points AS MATERIALIZED (
    SELECT gid, folder, prev_folder, latitude, longitude
    FROM located_planes JOIN successions USING (folder)
    WHERE is_current AND has_centroid
), nearest AS (
    SELECT a.gid, b.gid AS prev_gid, 1000 * $km(a.latitude, a.longitude, b.latitude, b.longitude) AS distance_m
    FROM points a JOIN points b ON b.folder = a.prev_folder AND abs(a.latitude - b.latitude) < 0.001
    WHERE distance_m <= 3
    QUALIFY row_number() OVER (PARTITION BY a.gid ORDER BY distance_m, b.gid) = 1
)
SELECT gid, folder, prev_folder, prev_gid, distance_m
FROM points LEFT JOIN nearest USING (gid)
WHERE prev_folder IS NOT NULL
