-- uses: zip_potential
WITH cities AS (
    SELECT year, state, city, sum(solar_power) AS solar_power
    FROM zip_potential
    WHERE year IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
SELECT year, scope, state, city, solar_power,
       row_number() OVER (PARTITION BY year, scope, if(scope = 'state', state, '')
                          ORDER BY round(solar_power, 6) DESC NULLS LAST, state, city)::INT AS market_rank
FROM (SELECT *, unnest(['nation', 'state']) AS scope FROM cities)
QUALIFY market_rank <= 10
