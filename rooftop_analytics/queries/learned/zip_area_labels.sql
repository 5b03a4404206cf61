-- The rows of unsurveyed_zip_model, without the prediction.
-- uses: latest_survey_market
WITH surveyed AS (
    SELECT zip, tot_developable_area AS surveyed_area
    FROM latest_survey_market
    WHERE surveyed_area > 0 AND isfinite(surveyed_area)
)
SELECT zip,
       CASE WHEN surveyed_area IS NULL THEN 'predict' WHEN zip[-1] IN ('0', '5') THEN 'test' ELSE 'train' END AS role,
       surveyed_area
FROM zip_directory LEFT JOIN surveyed USING (zip)
