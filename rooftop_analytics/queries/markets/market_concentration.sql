-- uses: zip_potential
WITH zips AS (
    SELECT year, zip, sum(solar_power) AS solar_power FROM zip_potential GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS market_rank,
       sum(solar_power) OVER ranking / sum(solar_power) OVER whole AS cumulative_share,
       (sum(solar_power) OVER ranking - solar_power) / sum(solar_power) OVER whole < 0.8 AS in_core
FROM zips
WHERE solar_power > 0 AND isfinite(solar_power)
WINDOW whole AS (PARTITION BY year),
       ranking AS (PARTITION BY year ORDER BY round(solar_power, 6) DESC, zip ROWS UNBOUNDED PRECEDING)
