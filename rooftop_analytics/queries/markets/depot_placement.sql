-- uses: markets_in_reach
WITH RECURSIVE picks AS (
    SELECT 0 AS pick, '' AS zip, 0::BIGINT AS n_markets, 0::DOUBLE AS gain, []::VARCHAR[] AS served
    UNION ALL (
        SELECT pick + 1, r.zip, count(*), sum(solar_power), served || list(market)
        FROM picks JOIN markets_in_reach r ON NOT list_contains(served, market)
        WHERE pick < 10
        GROUP BY pick, r.zip, served
        ORDER BY round(sum(solar_power), 6) DESC, r.zip
        LIMIT 1
    )
)
SELECT pick, zip, n_markets, gain AS solar_power,
       sum(gain) OVER (ORDER BY pick)
           / (SELECT sum(solar_power) FROM markets_in_reach WHERE zip = market) AS served_share
FROM picks
WHERE pick > 0
