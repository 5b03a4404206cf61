-- Every ZIP with each market that lies within 25 km of it.
-- uses: latest_survey_market, zip_cells
SELECT z.zip, m.zip AS market, tot_developable_area, solar_power
FROM (FROM latest_survey_market JOIN zip_cells USING (zip) WHERE solar_power > 0 AND isfinite(solar_power)) m
JOIN zip_cells z ON z.latitude BETWEEN m.latitude - 1 AND m.latitude + 1
WHERE $km(z.latitude, z.longitude, m.latitude, m.longitude) <= 25
