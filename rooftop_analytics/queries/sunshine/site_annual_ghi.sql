-- uses: scaled_matrix
SELECT site_id, year, latitude, longitude, elevation_m,
       list_count(ghi_raw)::INT AS n_samples, list_sum(ghi_raw)::DOUBLE / factor AS ghi
FROM scaled_matrix JOIN sites USING (site_id)
