-- uses: versioned_planes
SELECT * EXCLUDE (row_id, area, padded_zip, survey_area, is_current) FROM versioned_planes WHERE is_current
