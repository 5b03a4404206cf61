-- uses: zip_potential
WITH totals AS (
    SELECT ['zip', 'city', 'state', 'nation'][1 + bit_count(grouping(state, city, zip))] AS level,
           year, state, city, zip,
           sum(tot_developable_area) AS tot_developable_area, sum(solar_power) AS solar_power
    FROM zip_potential
    GROUP BY year, ROLLUP (state, city, zip)
)
SELECT *, CASE WHEN level <> 'nation' THEN solar_power / nullif(sum(solar_power) OVER siblings, 0) END AS parent_share
FROM totals
WINDOW siblings AS (PARTITION BY level, year, if(level = 'state', NULL, state), if(level = 'zip', city, NULL))
