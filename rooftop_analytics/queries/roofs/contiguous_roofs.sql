-- uses: versioned_planes, outline_vertices
WITH RECURSIVE corners AS MATERIALIZED (
    SELECT DISTINCT gid, folder, area, x + 0 AS x, y + 0 AS y
    FROM versioned_planes JOIN outline_vertices ON wkt = the_geom_4326
    WHERE is_current AND kind LIKE '%POLYGON'
), links AS MATERIALIZED (
    SELECT DISTINCT a.gid, b.gid AS other FROM corners a JOIN corners b USING (folder, x, y)
), reached AS (
    SELECT gid, gid AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (gid) WHERE origin < other
)
SELECT gid, folder, roof_id, count(*) OVER roof AS n_planes, sum(area) OVER roof AS roof_area
FROM (SELECT DISTINCT gid, folder, area FROM corners)
JOIN (SELECT gid, min(origin) AS roof_id FROM reached GROUP BY gid) USING (gid)
WINDOW roof AS (PARTITION BY roof_id)
