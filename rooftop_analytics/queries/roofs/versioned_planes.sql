-- Every delivered plane, numbered, with whether it is the current version of its gid.
SELECT *, row_number() OVER () AS row_id, flatarea_m2 + slopearea_m2 AS area, $padded(zip) AS padded_zip,
       left(folder, greatest(length(folder) - 3, 0)) AS survey_area,
       row_number() OVER (
           PARTITION BY gid
           ORDER BY delivered_at DESC, flatarea_m2 DESC, slopearea_m2 DESC, bldg_fid DESC, year DESC, zip DESC,
                    city DESC, state DESC, footprint_m2 DESC, the_geom_4326 DESC, folder DESC
       ) = 1 AS is_current
FROM rooftop_planes
