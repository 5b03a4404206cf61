-- The rows of slope_area_imputation, without the prediction.
-- uses: rooftop_upsert
SELECT gid, if(slopearea_m2 > 0 AND isfinite(slopearea_m2), if(gid % 5 = 0, 'test', 'train'), 'predict') AS role,
       flatarea_m2, slopearea_m2
FROM rooftop_upsert
WHERE flatarea_m2 > 0 AND isfinite(flatarea_m2)
