-- uses: markets_in_reach
SELECT zip, count(market) AS n_markets, coalesce(sum(tot_developable_area), 0) AS tot_developable_area,
       coalesce(sum(solar_power), 0) AS solar_power
FROM zip_cells LEFT JOIN markets_in_reach USING (zip)
GROUP BY zip
