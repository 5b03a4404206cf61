"""Geospatial range joins implemented as equi-joins on grid cells."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, lit, struct, when

from rooftop_analytics.functions.sphere import (
    EARTH_RADIUS_KM,
    distance_km,
    is_valid_point,
)
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import checkpoint_with_metrics

BBOX_COLUMNS = ("south", "north", "west", "east")

_CELL_DEGREES = [2**-7, 2**-5, 0.125, 0.5, 2.0, 8.0, 32.0, 180.0]
_TOLERANCE_DEGREES = 1e-9


class SearchGrid:
    """Spatial grid index with tiles about ``tile_km`` wide, for running distance searches as equi-joins.

    Latitude bands have fewer tiles near the poles and wrap at the antimeridian, so a search circle
    intersects about the same number of tiles at any location.
    """

    def __init__(self, tile_km: float):
        if not tile_km >= 0.001:
            raise ValueError(f"tiles must be at least a metre wide, not {tile_km} km")
        self._size = f"{math.degrees(tile_km / EARTH_RADIUS_KM)}d"
        self._n_across = f"greatest(floor(360 * cos(radians((_band + 0.5d) * {self._size})) / {self._size}), 1)"

    def place(self, points: DataFrame) -> DataFrame:
        """Add the ID of the ``_tile`` containing each point, or null for invalid points."""
        banded = points.withColumn(
            "_band", when(is_valid_point(), expr(self._band("latitude")))
        )
        column_index = f"nvl2(_band, {self._across('longitude')}, NULL)"
        return banded.withColumn("_tile", expr(self._number(column_index))).drop(
            "_band"
        )

    def place_around(self, points: DataFrame, radius_km: float) -> DataFrame:
        """Explode each valid point into one row per ``_tile`` that may be within ``radius_km`` of it."""
        radius_deg = (
            f"{math.degrees(radius_km / EARTH_RADIUS_KM) + _TOLERANCE_DEGREES}d"
        )
        half_width = f"""if(abs(latitude) + {radius_deg} >= {90 - _TOLERANCE_DEGREES}d, 180d,
            degrees(asin(sin(radians({radius_deg})) / cos(radians(latitude)))))"""
        south = self._band(f"greatest(latitude - {radius_deg}, -90)")
        north = self._band(f"least(latitude + {radius_deg}, 90)")
        west = self._across("longitude - _half_width")
        east = self._across("longitude + _half_width")
        return (
            points.filter(is_valid_point())
            .selectExpr(
                "*",
                f"{half_width} AS _half_width",
                f"explode(sequence({south}, {north})) AS _band",
            )
            .selectExpr(
                "*",
                f"explode(sequence({west}, least({east}, {west} + {self._n_across} - 1))) AS _across",
            )
            .withColumn("_tile", expr(self._number("_across")))
            .drop("_half_width", "_band", "_across")
        )

    def _band(self, latitude: str) -> str:
        return f"floor(({latitude}) / {self._size})"

    def _across(self, longitude: str) -> str:
        return f"floor(({longitude}) / 360 * {self._n_across})"

    def _number(self, column_index: str) -> str:
        return f"shiftleft(_band, 32) + pmod({column_index}, {self._n_across})"


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before a join with a high per-row cost."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def join_points_in_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each valid point to every bounding box that contains it, boundaries included.

    A box has ``south``, ``north``, ``west`` and ``east``, and crosses the antimeridian if west > east.
    Each box is indexed at a grid resolution close to its own size, so it always covers at most nine
    cells on each side of the antimeridian.
    """
    longitude_ranges = """
        if(west <= east, array(array(west, east)), array(array(west, 180d), array(-180d, east)))
    """
    clipped = (
        boxes.dropna(subset=list(BBOX_COLUMNS))
        .selectExpr("*", f"explode({longitude_ranges}) AS _side")
        .selectExpr(
            *boxes.columns,
            "greatest(south, -90d) AS _south",
            "least(north, 90d) AS _north",
            "greatest(_side[0], -180d) AS _west",
            "least(_side[1], 180d) AS _east",
        )
        .filter("_south <= _north AND _west <= _east")
    )
    extent = expr("greatest(_north - _south, _east - _west)")
    indexed_boxes = checkpoint_with_metrics(
        clipped.withColumn(
            "_size", F.filter(lit(_CELL_DEGREES), lambda size: 2 * size >= extent)[0]
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(_south / _size), floor(_north / _size))) AS _row",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(_west / _size), floor(_east / _size))) AS _column",
        ),
        sizes=collect_set("_size"),
    )
    probes = (
        points.filter(is_valid_point())
        .withColumn(
            "_size",
            explode(lit(sorted(indexed_boxes.metrics["sizes"])).cast("array<double>")),
        )
        .selectExpr(
            "*",
            "floor(latitude / _size) AS _row",
            "floor(longitude / _size) AS _column",
        )
    )
    return (
        lookup_join(probes, indexed_boxes, ["_size", "_row", "_column"], "inner")
        .filter(
            "latitude BETWEEN _south AND _north AND longitude BETWEEN _west AND _east"
        )
        .select(*points.columns, *boxes.columns)
    )


def join_points_within_radius(
    points: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Join each valid point to every row of ``targets`` within ``radius_km``, added as the struct ``other``.

    The result has one row per pair, so aggregate rows with identical coordinates before calling this.
    """
    grid = SearchGrid(radius_km)
    indexed_targets = grid.place_around(targets, radius_km).select(
        "_tile", struct(*targets.columns).alias("other")
    )
    return (
        lookup_join(grid.place(spread(points)), indexed_targets, ["_tile"], "inner")
        .filter(
            distance_km("latitude", "longitude", "other.latitude", "other.longitude")
            <= radius_km
        )
        .drop("_tile")
    )
