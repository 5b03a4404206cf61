-- uses: cell_year_join
SELECT year, state,
       CASE WHEN coalesce(zip, '') = '' THEN 'no_zip'
            WHEN $padded(zip) NOT IN (SELECT z.zip FROM zip_points z) THEN 'unknown_zip'
            WHEN geohash IS NULL THEN 'no_point'
            WHEN avg_ghi IS NULL THEN 'no_irradiance'
            WHEN tot_flatarea_m2 + tot_slopearea_m2 IS NULL THEN 'no_area'
            ELSE 'estimated' END AS status,
       count(*) AS n_groups, sum(n_planes)::BIGINT AS n_planes,
       sum(tot_flatarea_m2 + tot_slopearea_m2) AS tot_developable_area
FROM cell_year_join
GROUP BY 1, 2, 3
