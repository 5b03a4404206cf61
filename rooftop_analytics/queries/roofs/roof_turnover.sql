-- uses: resurvey_matches
WITH surveys AS (
    SELECT folder, survey_area, count(*) FILTER (has_centroid) AS n_planes
    FROM located_planes
    WHERE is_current
    GROUP BY ALL
), repeats AS (
    SELECT *, lag(folder) OVER history AS prev_folder, lag(n_planes) OVER history AS n_earlier
    FROM surveys
    WINDOW history AS (PARTITION BY survey_area ORDER BY folder)
)
SELECT folder, prev_folder, n_planes, count(prev_gid) AS n_known, n_planes - count(prev_gid) AS n_new,
       n_earlier - count(DISTINCT prev_gid) AS n_lost
FROM repeats LEFT JOIN resurvey_matches USING (folder, prev_folder)
WHERE prev_folder IS NOT NULL
GROUP BY folder, prev_folder, n_planes, n_earlier
