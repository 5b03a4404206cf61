-- uses: attach_site_metadata
SELECT * FROM attach_site_metadata
