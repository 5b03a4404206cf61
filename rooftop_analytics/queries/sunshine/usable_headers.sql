-- The file headers with a positive scale factor. NaN is told by its text, which no statistics hide.
SELECT * FROM irradiance_files WHERE psm_scale_factor > 0 AND psm_scale_factor::VARCHAR NOT LIKE '%nan'
