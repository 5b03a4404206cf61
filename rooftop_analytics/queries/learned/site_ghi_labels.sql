-- The rows of site_ghi_model, without the prediction.
-- uses: points_to_cells, site_annual_ghi
SELECT site_id,
       CASE WHEN typical_ghi IS NULL THEN 'predict' WHEN site_id % 5 = 0 THEN 'test' ELSE 'train' END AS role,
       typical_ghi
FROM points_to_cells
LEFT JOIN (SELECT site_id, median(ghi) AS typical_ghi FROM site_annual_ghi GROUP BY site_id) USING (site_id)
WHERE geohash_4 IS NOT NULL
