-- The matrix columns of the years that have a usable scale factor.
-- uses: usable_headers
SELECT site_id, year, ghi_raw, psm_scale_factor AS factor
FROM ghi_matrix JOIN usable_headers USING (year)
