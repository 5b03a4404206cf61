"""Column expressions for geohashes, distances, geometries, time series and energy."""
