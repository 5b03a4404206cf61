-- uses: usable_headers, points_to_cells
WITH winners AS (
    SELECT geohash_4 AS geohash, make_timestamp(epoch_us(observed_at)) AS utc, ghi_raw / psm_scale_factor AS ghi
    FROM readings JOIN usable_headers USING (year) JOIN points_to_cells USING (site_id)
    WHERE ghi BETWEEN 0 AND 10000 AND geohash_4 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, observed_at ORDER BY received_at DESC, ghi DESC) = 1
)
SELECT geohash, date_trunc('week', utc)::DATE AS week_start, count(*) AS n_samples, avg(ghi) AS avg_daily_ghi
FROM winners
GROUP BY ALL
