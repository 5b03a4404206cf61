-- uses: located_planes, cell_year_mean_ghi
WITH totals AS (
    SELECT min(gid) AS gid, count(*) AS n_planes, max(footprint_m2) AS footprint_m2,
           sum(flatarea_m2) + sum(slopearea_m2) AS dev_area
    FROM located_planes
    WHERE is_current AND bldg_fid IS NOT NULL
    GROUP BY folder, bldg_fid
)
SELECT folder, bldg_fid, year, zip, city, state, geohash, n_planes, t.footprint_m2, dev_area, avg_ghi,
       dev_area * avg_ghi / 1e9 AS solar_power
FROM totals t JOIN located_planes USING (gid) LEFT JOIN cell_year_mean_ghi USING (geohash, year)
WHERE is_current
