-- uses: zip_cells
WITH directory AS MATERIALIZED (
    SELECT zip, lat, lng, $geohash(lat, lng, 4) AS cell FROM zip_directory WHERE $valid(lat, lng)
), usage AS (
    SELECT $padded(zip) AS zip, count(*) AS n_planes FROM rooftop_planes GROUP BY 1
)
SELECT zip, coalesce(z.latitude, lat) AS latitude, coalesce(z.longitude, lng) AS longitude,
       CASE WHEN geohash IS NOT NULL THEN 'points' WHEN cell IS NOT NULL THEN 'directory' END AS source,
       CASE WHEN geohash IS NOT NULL AND cell IS NOT NULL THEN $km(z.latitude, z.longitude, lat, lng) END AS gap_km,
       geohash = cell AS same_cell, coalesce(n_planes, 0) AS n_planes
FROM (SELECT zip FROM zip_points UNION SELECT zip FROM zip_directory)
LEFT JOIN zip_cells z USING (zip)
LEFT JOIN directory USING (zip)
LEFT JOIN usage USING (zip)
