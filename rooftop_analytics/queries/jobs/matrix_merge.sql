WITH winners AS (
    SELECT site_id, year, n_steps, step, ghi_raw
    FROM readings SEMI JOIN sites USING (site_id) JOIN irradiance_files USING (year)
    WHERE step >= 0 AND step < n_steps AND coalesce(ghi_raw BETWEEN -32768 AND 32767, true)
    QUALIFY row_number() OVER (PARTITION BY site_id, year, step ORDER BY received_at DESC, ghi_raw DESC) = 1
), edits AS (
    SELECT site_id, year, n_steps, list(step ORDER BY step) AS steps, list(ghi_raw ORDER BY step) AS samples
    FROM winners
    GROUP BY ALL
)
SELECT site_id, year,
       if(steps IS NULL, ghi_raw, [
           if(list_contains(steps, i), samples[list_position(steps, i)], ghi_raw[i + 1])::SMALLINT
           FOR i IN range(greatest(n_steps, len(ghi_raw)))
       ]) AS ghi_raw,
       CASE WHEN steps IS NULL THEN 'kept' WHEN m.ghi_raw IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       coalesce(len(steps), 0)::INT AS n_applied
FROM ghi_matrix m FULL JOIN edits USING (site_id, year)
