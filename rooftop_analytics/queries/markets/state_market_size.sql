-- uses: zip_potential
SELECT year, state, sum(tot_developable_area) AS tot_developable_area, sum(solar_power) AS solar_power
FROM zip_potential
GROUP BY ALL
