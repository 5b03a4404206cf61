-- uses: outline_measures
SELECT gid, latitude, longitude FROM rooftop_planes LEFT JOIN outline_measures ON wkt = the_geom_4326
