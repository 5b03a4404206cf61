-- uses: located_totals
SELECT site_id, year, geohash, n_sites, ghi, median_ghi,
       CASE WHEN median_ghi > 0 THEN ghi / median_ghi END AS ratio,
       n_sites >= 3 AND median_ghi > 0 AND round(10 * abs(ghi - median_ghi) - median_ghi, 6) > 0 AS is_outlier
FROM located_totals
JOIN (SELECT geohash, year, count(*) AS n_sites, median(ghi) AS median_ghi FROM located_totals GROUP BY ALL)
    USING (geohash, year)
