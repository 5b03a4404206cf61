"""DataFrame transformations that convert between points, outlines, ZIP codes and geohash cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    left,
    lit,
    when,
    zeroifnull,
)

from rooftop_analytics.functions.geohash import DEFAULT_PRECISION, geohash
from rooftop_analytics.functions.places import padded_zip
from rooftop_analytics.functions.sphere import distance_km, is_valid_point
from rooftop_analytics.operators import outlines
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.operators.nearest import with_closest
from rooftop_analytics.workspace import checkpoint

SEARCH_RADIUS_KM = 40.0


def points_to_cells(
    points: DataFrame, precision: int = DEFAULT_PRECISION, output_col: str = "geohash"
) -> DataFrame:
    """Add the geohash of each row's ``latitude`` and ``longitude``; null for an invalid point."""
    return points.withColumn(output_col, geohash(precision=precision))


def explode_precisions(
    df: DataFrame, precisions: Sequence[int], geohash_col: str = "geohash"
) -> DataFrame:
    """Explode to one row per ``cell_precision``, setting ``geohash`` to ``geohash_col`` truncated to that length."""
    exploded = df.withColumn("cell_precision", explode(lit(sorted(set(precisions)))))
    return exploded.withColumn("geohash", left(geohash_col, "cell_precision"))


def get_valid_zip_points(zip_points: DataFrame) -> DataFrame:
    """Return ``zip``, ``latitude`` and ``longitude`` for gazetteer rows with valid coordinates."""
    return zip_points.filter(is_valid_point()).select("zip", "latitude", "longitude")


def zip_cells(zip_points: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Build a lookup table from ``padded_zip`` to valid gazetteer coordinates and their geohash."""
    return points_to_cells(
        get_valid_zip_points(zip_points), precision
    ).withColumnRenamed("zip", "padded_zip")


def zips_to_cells(
    df: DataFrame,
    zip_points: DataFrame,
    precision: int = DEFAULT_PRECISION,
    prefix: str = "",
) -> DataFrame:
    """Add ``latitude``, ``longitude`` and ``geohash`` of each row's ``zip``; null if it is unknown."""
    renames = {name: prefix + name for name in ("latitude", "longitude", "geohash")}
    lookup = zip_cells(zip_points, precision).withColumnsRenamed(renames)
    return lookup_join(
        df.withColumn("padded_zip", padded_zip()), lookup, ["padded_zip"]
    ).drop("padded_zip")


def with_outline_cells(
    planes: DataFrame, precision: int = DEFAULT_PRECISION, with_centroid: bool = False
) -> DataFrame:
    """Add ``outline_cell``, the nullable geohash of each outline's anchor point, and optionally its centroid."""
    cell = geohash(*outlines.anchor_coordinates(), precision).alias("outline_cell")
    centroid_cols = ["latitude", "longitude"] if with_centroid else []
    return outlines.with_measures(planes, *outlines.ANCHOR_MEASURES).select(
        *planes.columns, cell, *centroid_cols
    )


def geometries_to_cells(
    planes: DataFrame, zip_points: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Add each plane's ``geohash`` from its outline, falling back to its ZIP.

    ``located_by`` records the source: ``corner``, ``centroid``, ``zip`` or null.
    """
    has_valid_anchor = is_valid_point()
    fallback_source = when(col("zip_geohash").isNotNull(), "zip")
    return outlines.with_anchors(
        zips_to_cells(planes, zip_points, precision, prefix="zip_")
    ).select(
        *planes.columns,
        coalesce(geohash(precision=precision), "zip_geohash").alias("geohash"),
        when(has_valid_anchor, col("located_by"))
        .otherwise(fallback_source)
        .alias("located_by"),
    )


def with_plane_points(planes: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude``: the outline's centroid if valid, else the ZIP's point."""
    coordinate_cols = (
        when(is_valid_point(), col(name)).otherwise(col(f"zip_{name}")).alias(name)
        for name in ("latitude", "longitude")
    )
    geocoded = outlines.with_centroids(zips_to_cells(planes, zip_points, prefix="zip_"))
    return geocoded.select(*planes.columns, *coordinate_cols)


def with_nearest_zip(
    points: DataFrame,
    zip_points: DataFrame,
    radius_km: float = SEARCH_RADIUS_KM,
    output_col: str = "zip",
) -> DataFrame:
    """Add the nearest ZIP and its ``distance_km``; null if none is within ``radius_km``. The lowest ZIP breaks ties."""
    matches = with_closest(points, get_valid_zip_points(zip_points), "zip", radius_km)
    return matches.select(
        *points.columns, col("closest.zip").alias(output_col), "closest.distance_km"
    )


def repair_zips(
    centroids: DataFrame, zip_points: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Add ``repaired_zip`` and ``outcome``, and drop each plane's centroid (``latitude`` and ``longitude``).

    A ZIP is ``kept`` if the gazetteer has its point and the centroid is within ``radius_km`` or invalid.
    Otherwise it is ``replaced`` by the ZIP nearest to the centroid, or left ``unresolved``. The
    nearest-neighbour search runs only for planes whose ZIP is not kept.
    """
    columns = centroids.drop("latitude", "longitude").columns
    is_within_radius = (
        distance_km("latitude", "longitude", "zip_latitude", "zip_longitude")
        <= radius_km
    )
    has_valid_zip = col("zip_latitude").isNotNull() & (
        ~is_valid_point() | is_within_radius
    )
    geocoded = zips_to_cells(centroids, zip_points, prefix="zip_")
    flagged = checkpoint(
        geocoded.select(*columns, "latitude", "longitude", has_valid_zip.alias("kept"))
    )
    valid_rows = flagged.filter("kept").select(*columns, padded_zip(), lit("kept"))
    repaired_rows = with_nearest_zip(
        flagged.filter("NOT kept"), zip_points, radius_km, "repaired_zip"
    ).selectExpr(
        *columns,
        "repaired_zip",
        "nvl2(repaired_zip, 'replaced', 'unresolved') AS outcome",
    )
    return repaired_rows.union(valid_rows)


def merge_gazetteers(
    zip_points: DataFrame,
    zip_directory: DataFrame,
    planes: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Merge both gazetteers into one point per ZIP, preferring ``zip_points``.

    ``gap_km`` and ``same_cell`` measure the discrepancy between the sources, and ``n_planes`` counts
    the affected planes. The result is a drop-in replacement for ``zip_points`` in every operator.
    """
    in_points = is_valid_point()
    in_directory = is_valid_point("lat", "lng")
    in_both = in_points & in_directory
    same_cell = geohash(precision=precision) == geohash("lat", "lng", precision)
    plane_counts = planes.groupBy(padded_zip().alias("zip")).agg(
        count("*").alias("n_planes")
    )
    return (
        zip_points.select("zip", "latitude", "longitude")
        .join(zip_directory.select("zip", "lat", "lng"), "zip", "full")
        .join(plane_counts, "zip", "left")
        .select(
            "zip",
            when(in_points, col("latitude"))
            .when(in_directory, col("lat"))
            .alias("latitude"),
            when(in_points, col("longitude"))
            .when(in_directory, col("lng"))
            .alias("longitude"),
            when(in_points, "points").when(in_directory, "directory").alias("source"),
            when(in_both, distance_km("latitude", "longitude", "lat", "lng")).alias(
                "gap_km"
            ),
            when(in_both, same_cell).alias("same_cell"),
            zeroifnull("n_planes").alias("n_planes"),
        )
    )
