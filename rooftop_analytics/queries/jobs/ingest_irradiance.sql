-- uses: attach_site_metadata, ingested_years
SELECT * FROM attach_site_metadata SEMI JOIN ingested_years USING (year)
