-- uses: located_totals, zip_cells
WITH in_reach AS (
    SELECT zip, site_id, $km(z.latitude, z.longitude, s.latitude, s.longitude) AS km
    FROM zip_cells z
    JOIN (SELECT DISTINCT site_id, latitude, longitude FROM located_totals) s
        ON s.latitude BETWEEN z.latitude - 1 AND z.latitude + 1
    WHERE km <= 40
), taken AS (
    SELECT zip, year, km, ghi, 1 / pow(greatest(km, 0.1), 2) AS weight
    FROM in_reach JOIN located_totals USING (site_id)
    QUALIFY row_number() OVER (PARTITION BY zip, year ORDER BY km, site_id) <= 4
)
SELECT zip, year, count(*)::INT AS n_sites, min(km) AS nearest_km, sum(weight * ghi) / sum(weight) AS ghi
FROM taken
GROUP BY zip, year
