SELECT site_id, left(cell, 4) AS geohash_4, left(cell, 7) AS geohash_7, cell AS geohash_12
FROM (SELECT site_id, $geohash(latitude, longitude, 12) AS cell FROM sites)
