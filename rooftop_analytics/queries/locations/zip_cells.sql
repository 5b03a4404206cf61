-- The gazetteer's valid points with their cells.
SELECT zip, latitude, longitude, $geohash(latitude, longitude, 6) AS geohash_6, left(geohash_6, 4) AS geohash
FROM zip_points
WHERE $valid(latitude, longitude)
