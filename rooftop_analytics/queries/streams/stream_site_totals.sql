-- uses: usable_headers
WITH winners AS (
    FROM readings JOIN usable_headers USING (year)
    QUALIFY row_number() OVER (PARTITION BY site_id, year, step ORDER BY received_at DESC, ghi_raw DESC) = 1
)
SELECT site_id, year, count(ghi_raw) AS n_samples, max(step) AS last_step,
       sum(ghi_raw)::DOUBLE / psm_scale_factor AS ghi
FROM winners
GROUP BY site_id, year, psm_scale_factor
