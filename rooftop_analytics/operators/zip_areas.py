"""Find the ZIP boundary that contains each roof, which may differ from its recorded ZIP."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, flatten

from rooftop_analytics.functions import wkt
from rooftop_analytics.functions.energy import developable_area, solar_energy
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.functions.places import padded_zip
from rooftop_analytics.operators import (
    deliveries,
    geocoding,
    irradiance,
    outlines,
    potential,
)
from rooftop_analytics.operators.spatial_joins import join_points_in_boxes

_VERTICES_PER_STRIP = 16

# Positive if point (x, y) is to the left of edge e, and 0 if they are collinear.
_CROSS_PRODUCT = "(e.b.x - e.a.x) * (y - e.a.y) - (e.b.y - e.a.y) * (x - e.a.x)"
_IS_ON_EDGE = f"""
    y BETWEEN least(e.a.y, e.b.y) AND greatest(e.a.y, e.b.y)
    AND x BETWEEN least(e.a.x, e.b.x) AND greatest(e.a.x, e.b.x) AND {_CROSS_PRODUCT} = 0
"""
_RAY_CROSSES_EDGE = (
    f"(e.a.y > y) != (e.b.y > y) AND ({_CROSS_PRODUCT} > 0) = (e.b.y > y)"
)
_POLYGON_CONTAINS_POINT = f"""
    NOT array_contains(
        transform(rings, (ring, i) -> size(filter(ring, e -> {_RAY_CROSSES_EDGE})) % 2 = int(i = 0)), false)
    OR exists(rings, ring -> exists(ring, e -> {_IS_ON_EDGE}))
"""


def join_points_in_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each planar point ``x``, ``y`` to the non-geometry columns of every polygon part that contains it.

    A part contains the points inside its shell and outside its holes, plus those on any of its rings.
    Geometries that cannot be parsed as polygons are skipped. Each part is split into horizontal strips,
    so a point is tested only against the edges that overlap its strip.
    """
    attribute_cols = polygons.drop(outlines.OUTLINE_COLUMN).columns
    y_template = "if({0} = n_strips, top, bottom + (top - bottom) * ({0}) / n_strips)"
    edges = "zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)), (a, b) -> struct(a AS a, b AS b))"
    overlaps_strip = "least(e.a.y, e.b.y) <= high AND greatest(e.a.y, e.b.y) >= low"
    strips = (
        polygons.select(
            *attribute_cols, explode(wkt.pieces(outlines.OUTLINE_COLUMN)).alias("rings")
        )
        .withColumn("vertices", flatten("rings"))
        .selectExpr(
            *attribute_cols,
            f"transform(rings, ring -> {edges}) AS rings",
            *("array_min(vertices.x) AS west", "array_max(vertices.x) AS east"),
            *("array_min(vertices.y) AS bottom", "array_max(vertices.y) AS top"),
            f"ceil(size(vertices) / {_VERTICES_PER_STRIP}) AS n_strips",
        )
        .selectExpr("*", "explode(sequence(1L, n_strips)) AS strip")
        .selectExpr(
            "*",
            f"{y_template.format('strip - 1')} AS low",
            f"{y_template.format('strip')} AS high",
        )
        .selectExpr(
            *(*attribute_cols, "low", "high", "strip = n_strips AS is_top"),
            f"transform(rings, ring -> filter(ring, e -> {overlaps_strip})) AS rings",
            *(_clamp_sql("low", 90, "south"), _clamp_sql("high", 90, "north")),
            *(_clamp_sql("west", 180, "west"), _clamp_sql("east", 180, "east")),
        )
    )
    clamped_coords = _clamp_sql("y", 90, "latitude"), _clamp_sql("x", 180, "longitude")
    probe_points = points.dropna(subset=["x", "y"]).selectExpr("*", *clamped_coords)
    candidate_pairs = join_points_in_boxes(probe_points, strips).filter(
        "y >= low AND (y < high OR is_top)"
    )
    return candidate_pairs.filter(_POLYGON_CONTAINS_POINT).select(
        *points.columns, *attribute_cols
    )


def misfiled_market(
    planes: DataFrame,
    zip_points: DataFrame,
    annual_ghi: DataFrame,
    boundaries: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Aggregate plane count, area and energy from the latest surveys by ``filed_zip`` and ``located_zip``.

    ``located_zip`` is the lowest ZIP whose boundary contains the plane's centroid, or null if none does.
    Energy uses the mean irradiance across all years for the cell of the plane's outline.
    """
    geocode_outlines = partial(
        geocoding.with_outline_cells, precision=precision, with_centroid=True
    )
    current_planes = deliveries.get_current_plane_attributes(planes, geocode_outlines)
    latest = deliveries.filter_latest_surveys(current_planes).withColumnsRenamed(
        {"longitude": "x", "latitude": "y"}
    )
    located_zips = (
        join_points_in_polygons(
            latest.select("gid", "x", "y"),
            boundaries.select("zip", outlines.OUTLINE_COLUMN),
        )
        .groupBy("gid")
        .agg(F.min("zip").alias("located_zip"))
    )
    totals = (
        latest.join(located_zips, "gid", "left")
        .groupBy(padded_zip().alias("zip"), "located_zip", "outline_cell")
        .agg(count("*").alias("n_planes"), F.sum(developable_area()).alias("dev_area"))
    )
    cell_totals = geocoding.zips_to_cells(totals, zip_points, precision)
    cell_totals = cell_totals.withColumn("geohash", coalesce("outline_cell", "geohash"))
    return (
        potential.with_cell_irradiance(
            cell_totals, irradiance.cell_means(annual_ghi, precision)
        )
        .groupBy(col("zip").alias("filed_zip"), "located_zip")
        .agg(
            F.sum("n_planes").alias("n_planes"),
            F.sum("dev_area").alias("dev_area"),
            F.sum(solar_energy("dev_area")).alias("solar_power"),
        )
    )


def _clamp_sql(expr: str, limit: int, alias: str) -> str:
    """Build a SQL expression that clamps ``expr`` to ``[-limit, limit]``.

    Planar coordinates may exceed the latitude/longitude range. Clamping both boxes and points loses no matches.
    """
    return f"greatest(least({expr}, {limit}d), -{limit}d) AS {alias}"
