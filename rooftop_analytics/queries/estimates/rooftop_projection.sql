SELECT bldg_fid, year, zip, city, state, footprint_m2, flatarea_m2, slopearea_m2 FROM rooftop_planes
