"""Exact Gabriel graph: two points share an edge if no other point lies inside their diametral circle.

Each group's points are indexed in a bounding box tree, which is traversed twice with one join per
level. The first traversal finds each point's candidate neighbours at any distance, pruning boxes that
are fully occluded by another point. The second checks each candidate pair for a point inside its circle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from rooftop_analytics.functions.geohash import MAX_PRECISION, geohash
from rooftop_analytics.functions.sphere import EARTH_RADIUS_KM
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.operators.nearest import with_nearest
from rooftop_analytics.operators.ranking import with_positions
from rooftop_analytics.workspace import (
    CheckpointResult,
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
)

# Nearest neighbours are only used to prune boxes early. Their number does not affect the resulting graph.
_N_NEAREST = 24
_POINTS_PER_TASK = 5_000
_CHILDREN_PER_BOX = 16


def gabriel_edges(points: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the Gabriel edges (``a`` < ``b``) between each group's ``node`` values. Each group is always connected.

    Circle tests use planar ``x`` and ``y``. Valid ``latitude`` and ``longitude`` are needed for the spatial search.
    """
    points = checkpoint(
        points.select(*group_keys, "latitude", "longitude", "node", "x", "y")
    )
    neighbours, levels = run_concurrently(
        points.sparkSession,
        lambda: with_nearest(
            points,
            points,
            "node",
            math.pi * EARTH_RADIUS_KM,
            _N_NEAREST + 1,
            group_keys,
            _POINTS_PER_TASK,
        ),
        lambda: _build_box_levels(points, group_keys),
    )
    pairs = checkpoint(_find_candidate_pairs(neighbours, levels, group_keys))
    return pairs.select("a", "b").join(
        _find_blocked_pairs(pairs, levels, group_keys), ["a", "b"], "anti"
    )


def _build_box_levels(
    points: DataFrame, group_keys: Sequence[str]
) -> list[CheckpointResult]:
    """Build the levels of the bounding box tree, ordered from root to leaves.

    Each ``box`` lists its children in ``parts``, with the bounds and a representative point of each.
    The root is box 0, and the children in the last level are single points.
    """
    ordered = with_positions(
        points.withColumn("cell", geohash(precision=MAX_PRECISION)),
        group_keys,
        ["cell", "node"],
    )
    boxes = ordered.selectExpr(
        *group_keys,
        "position - 1 AS box",
        "node",
        "x",
        "y",
        "x AS west",
        "x AS east",
        "y AS south",
        "y AS north",
    )
    levels = []
    while not levels or levels[0].metrics["last_box"]:
        parents = boxes.select(
            *group_keys, struct(*boxes.drop(*group_keys).columns).alias("part")
        ).groupBy(*group_keys, expr(f"part.box DIV {_CHILDREN_PER_BOX}").alias("box"))
        levels.insert(
            0,
            checkpoint_with_metrics(
                parents.agg(expr("sort_array(collect_list(part)) AS parts")),
                last_box=F.max("box"),
            ),
        )
        boxes = levels[0].frame.selectExpr(
            *group_keys,
            "box",
            *(
                f"parts[int(size(parts) / 2)].{name} AS {name}"
                for name in ("node", "x", "y")
            ),
            *(f"array_min(parts.{side}) AS {side}" for side in ("west", "south")),
            *(f"array_max(parts.{side}) AS {side}" for side in ("east", "north")),
        )
    return levels


def _find_candidate_pairs(
    neighbours: DataFrame, levels: list[CheckpointResult], group_keys: Sequence[str]
) -> DataFrame:
    """Return candidate pairs: every Gabriel edge, plus some false positives."""
    # The in-circle test for ``c`` is linear in the far endpoint, so checking a box's corners covers the whole box.
    occludes_child = """
        greatest((c.x - x) * (c.x - part.west), (c.x - x) * (c.x - part.east))
        + greatest((c.y - y) * (c.y - part.south), (c.y - y) * (c.y - part.north)) < 0
    """
    visible_children = f"filter(parts, part -> NOT (exists(nearest, c -> {occludes_child}) OR exists(parts, c -> {occludes_child})))"
    probes = neighbours.withColumn("box", expr("0L"))
    for level in levels:
        probes = (
            lookup_join(probes, level, [*group_keys, "box"])
            .selectExpr(
                *group_keys,
                "node",
                "x",
                "y",
                "nearest",
                f"explode({visible_children}) AS seen",
            )
            .withColumn("box", col("seen.box"))
        )
    return probes.filter("node < seen.node").selectExpr(
        *group_keys,
        "node AS a",
        "seen.node AS b",
        "x AS a_x",
        "y AS a_y",
        "seen.x AS b_x",
        "seen.y AS b_y",
    )


def _find_blocked_pairs(
    pairs: DataFrame, levels: list[CheckpointResult], group_keys: Sequence[str]
) -> DataFrame:
    """Return the pairs whose circle contains a point. A null ``box`` marks a blocked pair in later levels."""

    def circle_power_sql(x: str, y: str) -> str:
        """Return SQL for the power of a point with respect to the pair's circle, which is negative inside it."""
        return f"({x} - a_x) * ({x} - b_x) + ({y} - a_y) * ({y} - b_y)"

    min_box_power = circle_power_sql(
        "least(greatest((a_x + b_x) / 2, c.west), c.east)",
        "least(greatest((a_y + b_y) / 2, c.south), c.north)",
    )
    # The tolerance prevents rounding errors from pruning a box that barely intersects the circle.
    next_boxes = f"""
        if(box IS NULL OR exists(parts, c -> {circle_power_sql("c.x", "c.y")} < 0), array(NULL),
           filter(parts, c -> {min_box_power} < 1e-9 * (abs(a_x - b_x) + abs(a_y - b_y))).box)
    """
    probes = pairs.withColumn("box", expr("0L"))
    for level in levels:
        probes = lookup_join(probes, level, [*group_keys, "box"]).selectExpr(
            *pairs.columns, f"explode({next_boxes}) AS box"
        )
    return probes.filter("box IS NULL").select("a", "b")
