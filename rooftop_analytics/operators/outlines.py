"""Centroids, anchors and areas of roof outlines. Malformed WKT yields nulls instead of raising an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, expr, isnan, radians, try_divide, when

from rooftop_analytics.functions import wkt
from rooftop_analytics.functions.columns import evaluate_once
from rooftop_analytics.functions.sphere import METRES_PER_DEGREE

OUTLINE_COLUMN = "the_geom_4326"
ANCHOR_MEASURES = ("kind", "latitude", "longitude", "south", "west")


def with_measures(
    frame: DataFrame, *fields: str, outline: str = OUTLINE_COLUMN
) -> DataFrame:
    """Parse each row's outline once and add the given ``fields`` of ``functions.wkt.measure_geometry``."""
    parsed = frame.withColumn("_shape", evaluate_once(wkt.measure_geometry(outline)))
    return parsed.select(*frame.columns, *(f"_shape.{field}" for field in fields))


def with_rings(frame: DataFrame, outline: str = OUTLINE_COLUMN) -> DataFrame:
    """Add the ``rings`` of each polygon or multipolygon; null for any other outline."""
    return frame.withColumn("rings", evaluate_once(wkt.rings(outline)))


def with_centroids(frame: DataFrame, outline: str = OUTLINE_COLUMN) -> DataFrame:
    """Add the planar centroid as ``latitude`` and ``longitude``, without validating coordinate ranges."""
    return with_measures(frame, "latitude", "longitude", outline=outline)


def anchor_coordinates() -> tuple[Column, Column]:
    """Build the ``latitude`` and ``longitude`` expressions for ``with_anchors`` from ``ANCHOR_MEASURES``."""
    return (
        expr("if(kind = 'MULTIPOLYGON', south, latitude) AS latitude"),
        expr("if(kind = 'MULTIPOLYGON', west, longitude) AS longitude"),
    )


def with_anchors(frame: DataFrame, outline: str = OUTLINE_COLUMN) -> DataFrame:
    """Add the anchor point used to assign a roof to a grid cell, and record its type in ``located_by``.

    The anchor is the south-west ``corner`` of the bounding box for a multipolygon, otherwise the ``centroid``.
    """
    return with_measures(frame, *ANCHOR_MEASURES, outline=outline).select(
        *frame.columns,
        *anchor_coordinates(),
        expr(
            "if(kind = 'MULTIPOLYGON', 'corner', nvl2(kind, 'centroid', NULL)) AS located_by"
        ),
    )


def area_m2() -> Column:
    """Compute an outline's area in square metres from its ``area`` and ``latitude`` columns."""
    return col("area") * METRES_PER_DEGREE**2 * cos(radians("latitude"))


def audit_areas(
    planes: DataFrame, min_ratio: float = 0.9, max_ratio: float = 1.1
) -> DataFrame:
    """Compare each polygon's declared flat area with the area of its outline.

    ``verdict`` is ``missing``, ``low``, ``high`` or ``ok``. A ``ratio`` near 10.76 indicates an area in square feet.
    """
    outline_m2 = area_m2()
    ratio = when(~isnan("flatarea_m2"), try_divide("flatarea_m2", outline_m2))
    verdict = (
        when(ratio.isNull(), "missing")
        .when(ratio < min_ratio, "low")
        .when(ratio > max_ratio, "high")
    )
    return (
        with_measures(planes, "area", "latitude")
        .filter("area > 0 AND abs(latitude) < 90")
        .select(
            "gid",
            "flatarea_m2",
            outline_m2.alias("outline_m2"),
            ratio.alias("ratio"),
            verdict.otherwise("ok").alias("verdict"),
        )
    )
