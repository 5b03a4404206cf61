"""Partition each city's ZIPs into compact, connected sales territories of similar market size.

Uses recursive bisection, choosing the best of many straight-line cuts until there are enough territories.
Each iteration splits all regions of all cities at once using running sums and aggregates, then restores
contiguity with connected components. No task holds a whole city, and the cost scales with its ZIP count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rooftop_analytics.functions.columns import is_positive_finite
from rooftop_analytics.operators import geocoding
from rooftop_analytics.operators.components import connected_components
from rooftop_analytics.operators.gabriel import gabriel_edges
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.operators.ranking import with_positions
from rooftop_analytics.workspace import checkpoint, materialize_to_parquet

_N_DIRECTIONS = 36
# Weight of imbalance in a cut's cost, relative to the fraction of spatial variance left after the cut.
_IMBALANCE_PENALTY = 6.0

_LOCATION_KEYS = ["survey_area", "latitude", "longitude"]
# A region will be split into ``parts`` territories and is keyed by the first of their IDs.
_TERRITORY_KEYS = ["survey_area", "territory"]
_CUT_KEYS = [*_TERRITORY_KEYS, "direction"]
_ITERATION_COLUMNS = ["node", "x", "y", "weight", *_TERRITORY_KEYS, "parts"]
_NEAR_SIDE_FRACTION = "(parts DIV 2) / parts"


def assign_balanced_territories(
    market: DataFrame, zip_points: DataFrame, per_city: int = 4
) -> DataFrame:
    """Assign each row of ``latest_survey_market`` a ``territory``, or a ``reason`` if it is unassigned.

    The reason is ``no_point`` or ``no_area``. Territories are numbered from 1 to ``per_city`` in each
    ``survey_area``, capped at its number of distinct ZIP points. ``territory_share`` is the territory's
    fraction of the city's total market, with unassigned ZIPs forming a separate group. Missing irradiance
    is imputed with the city mean for weighting; cities with no irradiance data are balanced by roof area.

    Adjacency follows the Gabriel graph: two ZIPs in a city are neighbours, at any distance, if no other
    ZIP lies inside the circle whose diameter joins them. Every territory is connected in this graph.
    """
    if per_city < 1:
        raise ValueError(f"per_city must be at least 1, not {per_city}")
    zips = _compute_zip_weights(market, zip_points)
    nodes = materialize_to_parquet(
        _build_nodes(zips.filter("reason IS NULL"), per_city)
    )
    edges = materialize_to_parquet(gabriel_edges(nodes, ["survey_area"]))

    assignments = nodes.select(*_ITERATION_COLUMNS)
    while not assignments.filter("parts > 1").isEmpty():
        cuts = _generate_candidate_cuts(assignments.filter("parts > 1"))
        for side in (True, False):
            cuts = _reassign_disconnected_components(cuts, edges, side)
        assignments = materialize_to_parquet(
            assignments.filter("parts = 1").union(_split_by_best_cut(cuts))
        )

    territories = assignments.select("node", "territory").join(
        nodes.select("node", *_LOCATION_KEYS), "node"
    )
    zip_territories = lookup_join(zips, territories, _LOCATION_KEYS)
    zip_territories = checkpoint(
        zip_territories.withColumn("territory", expr("nvl2(reason, NULL, territory)"))
    )
    totals = zip_territories.groupBy(*_TERRITORY_KEYS).agg(
        count("*").alias("territory_zips"),
        F.sum("solar_power").alias("territory_power"),
        F.sum("share").alias("territory_share"),
    )
    return lookup_join(zip_territories, totals, _TERRITORY_KEYS, null_safe=True).select(
        *(
            *_TERRITORY_KEYS,
            "zip",
            "latitude",
            "longitude",
            "tot_developable_area",
            "solar_power",
        ),
        *("territory_zips", "territory_power", "territory_share", "reason"),
    )


def _compute_zip_weights(market: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Add each ZIP's coordinates, its ``share`` of the city's market, and a ``reason`` if it is unassignable."""
    ghi, area = (
        when(is_positive_finite(name), col(name))
        for name in ("avg_ghi", "tot_developable_area")
    )
    zips = checkpoint(
        market.join(geocoding.get_valid_zip_points(zip_points), "zip", "left")
    )
    fallback_ghi = coalesce(avg(ghi), lit(1.0))
    city_stats = zips.groupBy("survey_area").agg(
        fallback_ghi.alias("usual_ghi"),
        (
            zeroifnull(F.sum(area * ghi))
            + fallback_ghi * zeroifnull(F.sum(when(ghi.isNull(), area)))
        ).alias("total"),
    )
    return lookup_join(zips, city_stats, ["survey_area"]).withColumns(
        {
            "share": try_divide(area * coalesce(ghi, "usual_ghi"), "total"),
            "reason": when(isnull("latitude"), "no_point").when(
                area.isNull(), "no_area"
            ),
        }
    )


def _build_nodes(zips: DataFrame, per_city: int) -> DataFrame:
    """Build one ``node`` per distinct point in a city, with projected ``x`` and ``y`` and total ZIP ``weight``."""
    locations = checkpoint(
        zips.groupBy(*_LOCATION_KEYS).agg(F.sum("share").alias("weight"))
    )
    city_stats = locations.groupBy("survey_area").agg(
        avg("latitude").alias("middle"),
        F.min("longitude").alias("meridian"),
        least(count("*"), lit(per_city)).cast("int").alias("parts"),
    )
    return lookup_join(locations, city_stats, ["survey_area"]).selectExpr(
        *_LOCATION_KEYS,
        f"xxhash64({', '.join(_LOCATION_KEYS)}) AS node",
        "(pmod(longitude - meridian + 180, 360) - 180) * cos(radians(middle)) AS x",
        "latitude - middle AS y",
        "weight",
        "1 AS territory",
        "parts",
    )


def _with_component(
    df: DataFrame, node_col: str, edges: DataFrame, component_col: str
) -> DataFrame:
    labelled = df.join(
        connected_components(edges).toDF(node_col, component_col), node_col, "left"
    )
    return labelled.withColumn(component_col, coalesce(component_col, node_col))


def _generate_candidate_cuts(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``direction``, with ``near`` marking nodes before the weight-balanced cut."""
    angle = f"direction * {2 * math.pi / _N_DIRECTIONS}d"
    projected = nodes.withColumn(
        "direction", explode(lit(list(range(_N_DIRECTIONS))))
    ).selectExpr(
        "*",
        f"round(x * cos({angle}) + y * sin({angle}), 9) AS along",
        f"y * cos({angle}) - x * sin({angle}) AS across",
    )
    ranked = with_positions(
        projected, _CUT_KEYS, ["along", "across"], accumulate="weight"
    )
    heaviest = nodes.groupBy(*_TERRITORY_KEYS).agg(
        expr("max(struct(round(weight, 12) AS weight, node)) AS heaviest")
    )
    # Nodes are indivisible, so a node above the target weight per territory becomes its own territory.
    is_near = f"""
        if(round(heaviest.weight / group_sum * parts, 9) > 1, node = heaviest.node,
           position = 1 OR (position < group_rows AND sum_before + weight / 2 < group_sum * {_NEAR_SIDE_FRACTION}))
    """
    return checkpoint(
        lookup_join(ranked, heaviest, _TERRITORY_KEYS).selectExpr(
            *_ITERATION_COLUMNS, "direction", f"{is_near} AS near"
        )
    )


def _reassign_disconnected_components(
    cuts: DataFrame, edges: DataFrame, side: bool
) -> DataFrame:
    """Keep the highest-weight connected component on ``side`` and move the rest to the opposite side."""
    members = cuts.filter(col("near") == side).withColumn(
        "member", xxhash64("node", "direction")
    )
    nodes_a, nodes_b = (
        members.selectExpr(f"node AS {end}", f"member AS member_{end}", *_CUT_KEYS)
        for end in "ab"
    )
    uncut_edges = (
        edges.join(nodes_a, "a")
        .join(nodes_b, ["b", *_CUT_KEYS])
        .selectExpr("member_a AS a", "member_b AS b")
    )
    members = checkpoint(_with_component(members, "member", uncut_edges, "patch"))
    largest = (
        members.groupBy(*_CUT_KEYS, "patch")
        .agg(struct(F.round(F.sum("weight"), 9), F.min("node")).alias("size"))
        .groupBy(*_CUT_KEYS)
        .agg(max_by("patch", "size").alias("largest"))
    )
    reassigned = lookup_join(members, largest, _CUT_KEYS).withColumn(
        "near", expr(f"(patch = largest) = {side}")
    )
    return materialize_to_parquet(
        cuts.filter(col("near") != side).union(reassigned.select(*cuts.columns))
    )


def _split_by_best_cut(cuts: DataFrame) -> DataFrame:
    """Apply each region's lowest-cost cut, allocating territories to each side by weight, capped by node count."""

    def sum_of_squares(condition: str) -> str:
        return f"count_if({condition}) * (var_pop(if({condition}, x, NULL)) + var_pop(if({condition}, y, NULL)))"

    near_share = "sum(if(near, weight, 0)) / sum(weight)"
    variance_ratio = f"try_divide({sum_of_squares('near')} + {sum_of_squares('NOT near')}, {sum_of_squares('true')})"
    min_parts = "greatest(1, parts - count_if(NOT near))"
    max_parts = "least(parts - 1, count_if(near))"
    best_cuts = (
        cuts.groupBy(*_CUT_KEYS, "parts")
        .agg(
            expr(
                f"round({_IMBALANCE_PENALTY} * abs({near_share} - {_NEAR_SIDE_FRACTION}) + {variance_ratio}, 9) AS cost"
            ),
            expr(
                f"int(least(greatest(round(parts * {near_share}), {min_parts}), {max_parts})) AS near_parts"
            ),
        )
        .groupBy(*_TERRITORY_KEYS)
        .agg(F.min(struct("cost", "direction", "near_parts")).alias("best"))
    )
    return (
        lookup_join(
            cuts, best_cuts.select(*_TERRITORY_KEYS, "best.*"), _CUT_KEYS, "inner"
        )
        .withColumn("territory", expr("if(near, territory, territory + near_parts)"))
        .withColumn("parts", expr("if(near, near_parts, parts - near_parts)"))
        .select(*_ITERATION_COLUMNS)
    )
