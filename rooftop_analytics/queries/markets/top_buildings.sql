-- uses: building_potential
SELECT year, zip,
       row_number() OVER (PARTITION BY year, zip
                          ORDER BY round(solar_power, 6) DESC, folder, bldg_fid)::INT AS lead_rank,
       folder, bldg_fid, dev_area, solar_power,
       solar_power / sum(solar_power) OVER (PARTITION BY year, zip) AS zip_share
FROM building_potential
WHERE zip IS NOT NULL AND solar_power > 0 AND isfinite(solar_power)
QUALIFY lead_rank <= 10
