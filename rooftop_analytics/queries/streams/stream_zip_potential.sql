-- uses: zip_potential
SELECT * FROM zip_potential
