-- uses: located_planes, zip_cells
WITH checked AS MATERIALIZED (
    SELECT *, zip_cell IS NOT NULL
              AND if(has_centroid, $km(latitude, longitude, zip_latitude, zip_longitude) <= 40, true) AS kept
    FROM located_planes
), nearest AS (
    SELECT row_id, z.zip AS nearest_zip, $km(p.latitude, p.longitude, z.latitude, z.longitude) AS km
    FROM (FROM checked WHERE has_centroid AND NOT kept) p
    JOIN zip_cells z ON z.latitude BETWEEN p.latitude - 1 AND p.latitude + 1
    WHERE km <= 40
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY km, z.zip) = 1
)
SELECT gid, zip, if(kept, padded_zip, nearest_zip) AS repaired_zip,
       CASE WHEN kept THEN 'kept' WHEN nearest_zip IS NOT NULL THEN 'replaced' ELSE 'unresolved' END AS outcome
FROM checked LEFT JOIN nearest USING (row_id)
