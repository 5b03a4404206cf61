-- uses: located_planes
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT year, $geohash(latitude, longitude, 5) AS cell,
           greatest(ceil(latitude / (180 / 4096)), -2047)::INT AS y,
           greatest(ceil(longitude / (360 / 8192)), -4095)::INT AS x, sum(area) AS dev_area
    FROM located_planes
    WHERE year IS NOT NULL AND isfinite(area) AND has_centroid
    GROUP BY 1, 2, 3, 4
    HAVING sum(area) >= 1000
), links AS MATERIALIZED (
    SELECT a.year, a.cell, b.cell AS other
    FROM dense a JOIN dense b ON a.year = b.year AND abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 8191)
), reached AS (
    SELECT year, cell, cell AS origin FROM dense
    UNION
    SELECT year, other, origin FROM reached JOIN links USING (year, cell) WHERE origin < other
)
SELECT year, cell AS geohash, dev_area, region_id,
       count(*) OVER region AS region_cells, sum(dev_area) OVER region AS region_area
FROM dense JOIN (SELECT year, cell, min(origin) AS region_id FROM reached GROUP BY ALL) USING (year, cell)
WINDOW region AS (PARTITION BY year, region_id)
