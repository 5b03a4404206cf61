-- uses: zip_potential
SELECT 'year' AS selection, * FROM zip_potential WHERE year = 2005
UNION ALL SELECT 'state', * FROM zip_potential WHERE year = 2005 AND state = 'KQ'
UNION ALL SELECT 'city', * FROM zip_potential WHERE year = 2005 AND state = 'KQ' AND city = 'Velmarrow'
