-- One row per sample, with its position and calendar day.
-- uses: scaled_matrix
SELECT *, raw / factor AS value, make_date(year, 1, 1) + step::INT AS day
FROM (SELECT site_id, year, factor, unnest(ghi_raw) AS raw, unnest(range(len(ghi_raw))) AS step FROM scaled_matrix)
