-- uses: zip_potential, ingested_years
SELECT * FROM zip_potential SEMI JOIN ingested_years USING (year)
