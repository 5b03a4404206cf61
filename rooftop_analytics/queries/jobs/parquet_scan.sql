SELECT * FROM rooftop_planes
