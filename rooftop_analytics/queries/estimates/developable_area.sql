SELECT gid, flatarea_m2, slopearea_m2, flatarea_m2 + slopearea_m2 AS dev_area FROM rooftop_planes
