-- uses: outline_measures
SELECT gid, flatarea_m2, area_deg2 * pow(111195, 2) * cos(radians(latitude)) AS outline_m2,
       CASE WHEN NOT isnan(flatarea_m2) THEN flatarea_m2 / outline_m2 END AS ratio,
       CASE WHEN ratio IS NULL THEN 'missing' WHEN ratio < 0.9 THEN 'low' WHEN ratio > 1.1 THEN 'high'
            ELSE 'ok' END AS verdict
FROM rooftop_planes JOIN outline_measures ON wkt = the_geom_4326
WHERE area_deg2 > 0 AND abs(latitude) < 90
