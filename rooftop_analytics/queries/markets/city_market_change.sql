-- uses: zip_cells, cell_year_mean_ghi
WITH zips AS (
    SELECT year, zip, city, state, sum(flatarea_m2) + sum(slopearea_m2) AS area
    FROM rooftop_planes
    WHERE year BETWEEN 2005 AND 2014 AND right(year::VARCHAR, 2) = right(folder, 2)
    GROUP BY ALL
), cities AS (
    SELECT state, city, t.year, sum(area) AS tot_developable_area, sum(area * avg_ghi / 1e9) AS solar_power
    FROM zips t
    JOIN zip_cells z ON z.zip = $padded(t.zip)
    JOIN cell_year_mean_ghi c ON c.geohash = z.geohash AND c.year = t.year
    WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(year) OVER history AS prev_year, solar_power / lag(solar_power) OVER history AS power_ratio,
       tot_developable_area / lag(tot_developable_area) OVER history AS area_ratio,
       power_ratio / area_ratio AS sun_ratio
FROM cities
WHERE least(tot_developable_area, solar_power) > 0 AND isfinite(tot_developable_area + solar_power)
WINDOW history AS (PARTITION BY state, city ORDER BY year)
