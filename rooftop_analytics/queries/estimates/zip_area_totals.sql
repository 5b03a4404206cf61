SELECT year, zip, city, state, count(*) AS n_planes, sum(footprint_m2) AS tot_footprint_m2,
       sum(flatarea_m2) AS tot_flatarea_m2, sum(slopearea_m2) AS tot_slopearea_m2
FROM rooftop_planes
GROUP BY ALL
