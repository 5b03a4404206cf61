-- uses: zip_potential, cell_year_mean_ghi
WITH yields AS (
    SELECT z.year, zip, city, state, tot_developable_area * c.avg_ghi / 1e9 AS power
    FROM zip_potential z JOIN cell_year_mean_ghi c USING (geohash)
    WHERE tot_developable_area IS NOT NULL
)
SELECT year, zip, city, state, count(*)::INT AS n_years, min(power) AS worst_power,
       if(min(power) = max(power), min(power), quantile_cont(power, 0.1)) AS p90_power,
       if(min(power) = max(power), min(power), quantile_cont(power, 0.5)) AS p50_power,
       max(power) AS best_power
FROM yields
GROUP BY ALL
