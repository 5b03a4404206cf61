-- uses: located_planes, cell_mean_ghi
SELECT gid, geohash, avg_ghi FROM located_planes LEFT JOIN cell_mean_ghi USING (geohash)
