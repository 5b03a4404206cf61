-- The totals per ZIP and cell with their unrounded area and energy.
-- uses: zip_cell_area_totals, cell_year_mean_ghi
SELECT *, tot_flatarea_m2 + tot_slopearea_m2 AS area, area * avg_ghi / 1e9 AS energy
FROM zip_cell_area_totals LEFT JOIN cell_year_mean_ghi USING (geohash, year)
