SELECT y.year,
       (SELECT count(*) FROM sites) AS n_sites,
       (SELECT count(*) FROM ghi_matrix m WHERE m.year = y.year) AS n_columns,
       (SELECT count(*) FROM sites s
        WHERE NOT EXISTS (FROM ghi_matrix m WHERE m.year = y.year AND m.site_id = s.site_id)) AS n_missing,
       (SELECT count(*) FROM ghi_matrix m ANTI JOIN sites USING (site_id) WHERE m.year = y.year) AS n_unknown,
       (SELECT count(*) FROM ghi_matrix m LEFT JOIN irradiance_files f ON f.year = m.year
        WHERE m.year = y.year AND len(ghi_raw) IS DISTINCT FROM n_steps) AS n_wrong_length,
       (SELECT count(*) FROM sites) = (SELECT count(*) FROM ghi_matrix m WHERE m.year = y.year) AS counts_agree
FROM (SELECT year FROM irradiance_files UNION SELECT year FROM ghi_matrix) y
