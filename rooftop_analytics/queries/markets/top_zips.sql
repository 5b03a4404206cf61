-- uses: zip_potential
WITH known AS (
    FROM zip_potential WHERE year IS NOT NULL AND zip IS NOT NULL
), lists AS (
    SELECT year, 'city' AS scope, state, city, zip, sum(solar_power) AS solar_power
    FROM known WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY ALL
    UNION ALL SELECT year, 'state', state, NULL, zip, sum(solar_power) FROM known WHERE state IS NOT NULL GROUP BY ALL
    UNION ALL SELECT year, 'nation', NULL, NULL, zip, sum(solar_power) FROM known GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY year, scope, state, city
                             ORDER BY round(solar_power, 6) DESC NULLS LAST, zip)::INT AS market_rank
FROM lists
QUALIFY market_rank <= 10
