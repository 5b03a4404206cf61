-- A cell is named here by its centre, which is exact in binary.
-- uses: zip_potential, located_totals
WITH RECURSIVE filled AS (
    SELECT 0 AS pass, year,
           (greatest(ceil(latitude / (180 / 1024)), -511) - 0.5) * (180 / 1024) AS y,
           (greatest(ceil(longitude / (360 / 1024)), -511) - 0.5) * (360 / 1024) AS x,
           0 AS fill_round, avg(ghi) AS ghi
    FROM located_totals
    GROUP BY ALL
    UNION ALL
    SELECT pass + 1, year, y + up * (180 / 1024), (x + across * (360 / 1024) + 540) % 360 - 180,
           coalesce(min(fill_round) FILTER (up = 0 AND across = 0), min(pass) + 1),
           coalesce(min(ghi) FILTER (up = 0 AND across = 0), avg(ghi))
    FROM (SELECT *, unnest([-1, 0, 1]) AS across FROM (SELECT *, unnest([-1, 0, 1]) AS up FROM filled))
    WHERE pass < 5 AND abs(y + up * (180 / 1024)) < 90
    GROUP BY 1, 2, 3, 4
)
SELECT year, zip, city, state, geohash, tot_developable_area, fill_round, ghi AS avg_ghi,
       tot_developable_area * ghi / 1e9 AS solar_power
FROM zip_potential
LEFT JOIN (SELECT *, $geohash(y, x, 4) AS geohash FROM filled WHERE pass = 5) USING (geohash, year)
