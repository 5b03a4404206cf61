-- Every delivered plane with its outline's measures, its ZIP's point and the cells that follow from them.
-- uses: versioned_planes, outline_measures, zip_cells
WITH anchored AS (
    SELECT p.*, m.* EXCLUDE (wkt), $valid(m.latitude, m.longitude) AS has_centroid,
           z.latitude AS zip_latitude, z.longitude AS zip_longitude, z.geohash AS zip_cell,
           if(kind = 'MULTIPOLYGON', south, m.latitude) AS anchor_y,
           if(kind = 'MULTIPOLYGON', west, m.longitude) AS anchor_x
    FROM versioned_planes p
    LEFT JOIN outline_measures m ON m.wkt = p.the_geom_4326
    LEFT JOIN zip_cells z ON z.zip = p.padded_zip
)
SELECT *, $geohash(anchor_y, anchor_x, 7) AS anchor_cell, coalesce(left(anchor_cell, 4), zip_cell) AS geohash
FROM anchored
