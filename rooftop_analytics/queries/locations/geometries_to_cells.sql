-- uses: located_planes
SELECT gid, geohash,
       CASE WHEN anchor_cell IS NOT NULL THEN if(kind = 'MULTIPOLYGON', 'corner', 'centroid')
            WHEN zip_cell IS NOT NULL THEN 'zip' END AS located_by
FROM located_planes
