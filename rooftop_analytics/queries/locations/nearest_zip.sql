-- uses: zip_cells
WITH valid_sites AS MATERIALIZED (
    FROM sites WHERE $valid(latitude, longitude)
), nearest AS (
    SELECT site_id, zip, $km(s.latitude, s.longitude, z.latitude, z.longitude) AS distance_km
    FROM valid_sites s JOIN zip_cells z ON z.latitude BETWEEN s.latitude - 1 AND s.latitude + 1
    WHERE distance_km <= 40
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY distance_km, zip) = 1
)
SELECT site_id, zip, distance_km FROM sites LEFT JOIN nearest USING (site_id)
