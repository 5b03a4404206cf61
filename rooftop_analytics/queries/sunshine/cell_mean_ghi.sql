-- uses: located_totals
SELECT geohash, avg(ghi) AS avg_ghi FROM located_totals GROUP BY geohash
