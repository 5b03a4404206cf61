-- uses: zip_cells
SELECT gid, p.zip, latitude, longitude, geohash
FROM rooftop_planes p LEFT JOIN zip_cells z ON z.zip = $padded(p.zip)
