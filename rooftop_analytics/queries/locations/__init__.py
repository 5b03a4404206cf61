"""Geocoding queries for sites, roofs and ZIP codes."""

from pyspark.sql import DataFrame, SparkSession

from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import cleaning, geocoding, outlines
from rooftop_analytics.operators.geocoding import SEARCH_RADIUS_KM
from rooftop_analytics.queries.inputs import QueryInputs
from rooftop_analytics.sinks.parquet import write_dataset
from rooftop_analytics.workspace import resolve_output_folder


def points_to_cells(
    spark: SparkSession, data_dir: str, precisions: tuple[int, ...] = (4, 7, 12)
) -> DataFrame:
    """Compute each site's geohash at the given precisions (1 to 12)."""
    geohashed_df = geocoding.points_to_cells(
        QueryInputs(spark, data_dir).sites, max(precisions)
    )
    return geohashed_df.selectExpr(
        "site_id", *(f"left(geohash, {n}) AS geohash_{n}" for n in precisions)
    )


def geometry_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of each roof outline, or null if the geometry cannot be parsed."""
    return outlines.with_centroids(QueryInputs(spark, data_dir).planes).select(
        "gid", "latitude", "longitude"
    )


def geometries_to_cells(
    spark: SparkSession, data_dir: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Assign each roof to a grid cell by its geometry, falling back to its ZIP's coordinates."""
    inputs = QueryInputs(spark, data_dir)
    geocoded_df = geocoding.geometries_to_cells(
        inputs.planes, inputs.zip_points, precision
    )
    return geocoded_df.select("gid", "geohash", "located_by")


def zips_to_cells(
    spark: SparkSession, data_dir: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Look up each roof's coordinates and grid cell using only its ZIP."""
    inputs = QueryInputs(spark, data_dir)
    return geocoding.zips_to_cells(
        inputs.planes.select("gid", "zip"), inputs.zip_points, precision
    )


def nearest_zip(
    spark: SparkSession, data_dir: str, within_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Find the nearest ZIP code to each irradiance site."""
    inputs = QueryInputs(spark, data_dir)
    nearest_df = geocoding.with_nearest_zip(inputs.sites, inputs.zip_points, within_km)
    return nearest_df.select("site_id", "zip", "distance_km")


def plane_zip_repair(
    spark: SparkSession, data_dir: str, within_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Repair missing, unknown or distant ZIPs so that the affected roofs can be included in estimates."""
    inputs = QueryInputs(spark, data_dir)
    centroids_df = outlines.with_centroids(inputs.planes).select(
        "gid", "zip", "latitude", "longitude"
    )
    return geocoding.repair_zips(centroids_df, inputs.zip_points, within_km)


def place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the city name variants that reports count as separate markets, with the most common spelling."""
    return cleaning.place_spellings(QueryInputs(spark, data_dir).planes)


def gazetteer_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup table merged from both gazetteers, including their discrepancies and the impact of each."""
    inputs = QueryInputs(spark, data_dir)
    merged_df = geocoding.merge_gazetteers(
        inputs.zip_points, inputs.zip_directory, inputs.planes
    )
    return write_dataset(
        merged_df, resolve_output_folder(spark, output_dir, "gazetteer")
    )
