-- uses: site_annual_ghi
SELECT latitude, longitude, ghi, year FROM site_annual_ghi
