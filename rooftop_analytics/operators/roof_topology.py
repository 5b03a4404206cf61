"""Spatial relationships between roofs and change detection across surveys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lag, lit

from rooftop_analytics.functions.columns import is_finite
from rooftop_analytics.functions.energy import developable_area
from rooftop_analytics.functions.geohash import GeohashGrid
from rooftop_analytics.functions.places import padded_zip, survey_area
from rooftop_analytics.functions.sphere import is_valid_point
from rooftop_analytics.operators import deliveries, geocoding, hulls, outlines
from rooftop_analytics.operators.components import with_component
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.operators.nearest import with_closest
from rooftop_analytics.operators.spatial_joins import join_points_in_boxes, spread
from rooftop_analytics.workspace import (
    CheckpointResult,
    checkpoint,
    checkpoint_with_metrics,
)

# Maximum geohash precision for packing a year and a cell into one 64-bit node ID.
_MAX_REGION_PRECISION = 6


def contiguous_roofs(planes: DataFrame) -> DataFrame:
    """Assign each current plane with polygon geometry to a contiguous roof.

    Planes in the same survey are adjacent if they share a vertex. ``roof_id`` is the roof's minimum ``gid``.
    """
    polygons = checkpoint(
        outlines.with_rings(deliveries.get_current_planes(planes))
        .filter("rings IS NOT NULL")
        .select(
            col("gid").alias("node"),
            "folder",
            developable_area().alias("area"),
            "rings",
        )
    )
    vertices = polygons.selectExpr(
        "node", "folder", "explode(rings) AS ring"
    ).selectExpr("node", "folder", "inline(slice(ring, 2, size(ring)))")
    labelled = checkpoint(
        with_component(polygons.drop("rings"), vertices, ["folder", "x", "y"])
    )
    roofs = labelled.groupBy("component").agg(
        F.min("node").alias("roof_id"),
        count("*").alias("n_planes"),
        F.sum("area").alias("roof_area"),
    )
    return lookup_join(labelled, roofs, ["component"]).selectExpr(
        "node AS gid", "folder", "roof_id", "n_planes", "roof_area"
    )


def market_regions(
    planes: DataFrame, precision: int = 5, min_area_m2: float = 1000.0
) -> DataFrame:
    """Group adjacent cells with at least ``min_area_m2`` of developable area into regions, per year.

    ``region_id`` is the region's minimum geohash.
    """
    if precision > _MAX_REGION_PRECISION:
        raise ValueError(
            f"regions are built from cells of at most precision {_MAX_REGION_PRECISION}"
        )
    grid = GeohashGrid(precision)
    dense_cells = checkpoint(
        outlines.with_centroids(
            planes.filter(col("year").isNotNull() & is_finite(developable_area()))
        )
        .filter(is_valid_point())
        .groupBy("year", grid.row().alias("row"), grid.column().alias("column"))
        .agg(F.sum(developable_area()).alias("dev_area"))
        .filter(col("dev_area") >= min_area_m2)
        .withColumn("geohash", grid.name("row", "column"))
        .withColumn(
            "node",
            expr(f"(bigint(year) * {grid.n_rows} + row) * {grid.n_columns} + column"),
        )
    )
    # Two cells are adjacent if and only if they share a corner.
    corners = dense_cells.selectExpr(
        "*", "explode(sequence(0, 3)) AS corner"
    ).selectExpr(
        "node",
        "year",
        "row + corner DIV 2 AS y",
        f"(column + corner % 2) % {grid.n_columns} AS x",
    )
    labelled = checkpoint(with_component(dense_cells, corners, ["year", "x", "y"]))
    regions = labelled.groupBy("component").agg(
        F.min("geohash").alias("region_id"),
        count("*").alias("region_cells"),
        F.sum("dev_area").alias("region_area"),
    )
    return lookup_join(labelled, regions, ["component"]).select(
        "year", "geohash", "dev_area", "region_id", "region_cells", "region_area"
    )


def resurvey_matches(planes: DataFrame, radius_m: float = 3.0) -> DataFrame:
    """Match each current plane in a repeat survey to the nearest plane in its city's previous survey.

    ``prev_gid`` is null if no previous centroid is within ``radius_m``, which indicates a new roof.
    """
    centroids = _get_current_centroids(planes)
    return _match_surveys(centroids, _find_repeat_surveys(centroids), radius_m)


def roof_turnover(planes: DataFrame, radius_m: float = 3.0) -> DataFrame:
    """Count the matched, new and lost planes of each repeat survey relative to the previous survey.

    Only planes with a valid centroid can be matched, so only those are counted.
    """
    centroids = _get_current_centroids(planes)
    surveys = _find_repeat_surveys(centroids)
    match_counts = (
        _match_surveys(centroids, surveys, radius_m)
        .groupBy("folder")
        .agg(
            count("prev_gid").alias("n_known"),
            count_distinct("prev_gid").alias("n_found_again"),
        )
    )
    counts = surveys.frame.join(match_counts, "folder", "left").fillna(0)
    return counts.selectExpr(
        "folder",
        "prev_folder",
        "n_planes",
        "n_known",
        "n_planes - n_known AS n_new",
        "n_earlier - n_found_again AS n_lost",
    )


def _get_current_centroids(planes: DataFrame) -> DataFrame:
    centroids = deliveries.get_current_plane_attributes(planes, outlines.with_centroids)
    return centroids.select("gid", "folder", "latitude", "longitude")


def _find_repeat_surveys(centroids: DataFrame) -> CheckpointResult:
    window = Window.partitionBy(survey_area()).orderBy("folder")
    lag_cols = {
        "prev_folder": lag("folder").over(window),
        "n_earlier": lag("n_planes").over(window),
    }
    surveys = centroids.groupBy("folder").agg(
        count_if(is_valid_point()).alias("n_planes")
    )
    return checkpoint_with_metrics(surveys.withColumns(lag_cols).dropna())


def _match_surveys(
    centroids: DataFrame, surveys: CheckpointResult, radius_m: float
) -> DataFrame:
    current = lookup_join(
        centroids.filter(is_valid_point()), surveys, ["folder"], "inner"
    )
    current = current.select(*centroids.columns, "prev_folder")
    previous = centroids.withColumnRenamed("folder", "prev_folder")
    previous = lookup_join(previous, surveys, ["prev_folder"], "left_semi")
    return with_closest(
        current, previous, "gid", radius_m / 1000, by=["prev_folder"]
    ).selectExpr(
        "gid",
        "folder",
        "prev_folder",
        "closest.gid AS prev_gid",
        "closest.distance_km * 1000 AS distance_m",
    )


def survey_extents(planes: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Compute each survey's convex hull of roof centroids and count the ZIPs in it with no roof records."""
    centroids = outlines.with_centroids(planes).filter(is_valid_point())
    extents = checkpoint(
        hulls.convex_hulls(
            centroids.selectExpr("folder", "longitude AS x", "latitude AS y"), "folder"
        )
        .withColumn("hull_area_deg2", hulls.ring_area("hull"))
        .filter("hull_area_deg2 > 0")
    )
    boxes = extents.selectExpr(
        "folder",
        "hull",
        "array_min(hull.y) AS south",
        "array_max(hull.y) AS north",
        "array_min(hull.x) AS west",
        "array_max(hull.x) AS east",
    )
    zips_with_roofs = planes.select(
        "folder", padded_zip().alias("zip"), lit(True).alias("has_roofs")
    ).distinct()
    counts = (
        join_points_in_boxes(spread(geocoding.get_valid_zip_points(zip_points)), boxes)
        .filter(hulls.hull_contains("hull", "longitude", "latitude"))
        .join(zips_with_roofs, ["folder", "zip"], "left")
        .groupBy("folder")
        .agg(count("*").alias("n_inside"), count("has_roofs").alias("n_with_roofs"))
    )
    return extents.join(counts, "folder", "left").select(
        "folder",
        hulls.ring_wkt("hull").alias("hull_wkt"),
        "hull_area_deg2",
        expr("coalesce(n_inside, 0) AS n_zips_inside"),
        expr("coalesce(n_inside - n_with_roofs, 0) AS n_zips_without_roofs"),
    )
