-- uses: versioned_planes, zip_cells, cell_mean_ghi
WITH latest AS (
    FROM versioned_planes WHERE is_current QUALIFY folder = max(folder) OVER (PARTITION BY survey_area)
), zips AS (
    SELECT padded_zip AS zip, count(*) AS n_planes, sum(flatarea_m2) + sum(slopearea_m2) AS tot_developable_area
    FROM latest
    GROUP BY padded_zip
)
SELECT zip, geohash, n_planes, tot_developable_area, avg_ghi, tot_developable_area * avg_ghi / 1e9 AS solar_power
FROM zips LEFT JOIN zip_cells USING (zip) LEFT JOIN cell_mean_ghi USING (geohash)
