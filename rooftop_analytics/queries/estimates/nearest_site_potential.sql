-- uses: located_planes, located_totals
WITH points AS MATERIALIZED (
    SELECT row_id, gid, year, area,
           if(has_centroid, latitude, zip_latitude) AS y, if(has_centroid, longitude, zip_longitude) AS x
    FROM located_planes
), nearest AS (
    SELECT row_id, site_id, ghi, $km(y, x, latitude, longitude) AS distance_km
    FROM points p JOIN located_totals s ON s.year = p.year AND latitude BETWEEN y - 1 AND y + 1
    WHERE distance_km <= 40
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance_km, site_id) = 1
)
SELECT gid, year, site_id, distance_km, ghi, area * ghi / 1e9 AS solar_power
FROM points LEFT JOIN nearest USING (row_id)
