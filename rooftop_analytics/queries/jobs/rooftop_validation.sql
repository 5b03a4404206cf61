-- uses: located_planes
SELECT gid, folder, concat_ws(',',
           if(year BETWEEN 2005 AND 2014 AND right(year::VARCHAR, 2) = right(folder, 2), NULL, 'year'),
           if(zip_cell IS NOT NULL, NULL, 'zip'),
           if(replace(city, ' ', '') <> '' AND replace(state, ' ', '') <> '', NULL, 'place'),
           if(flatarea_m2 >= 0 AND slopearea_m2 >= 0 AND isfinite(flatarea_m2) AND isfinite(slopearea_m2),
              NULL, 'area'),
           if(has_centroid, NULL, 'outline')) AS reasons
FROM located_planes
WHERE reasons <> ''
