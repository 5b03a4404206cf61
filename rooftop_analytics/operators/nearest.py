"""An exact k-nearest-neighbour join on the sphere, for points and targets of any density.

Points are partitioned into tiles, and targets are replicated to every tile within the search radius.
Each task searches one tile, with a bounded number of points and targets:

- A tile with too many points is salted across several tasks, with its targets replicated to each.
- A tile with too many targets is split, and each child prunes those that cannot be among its points' k nearest.

The splitting is the filtering algorithm of Kanungo et al., "An efficient k-means clustering
algorithm" (2002). Its first levels run here as joins, and ``tile_search`` continues within each task.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sqrt,
    width_bucket,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType
from pyspark.sql.pandas.types import to_arrow_schema

from rooftop_analytics import schemas
from rooftop_analytics.functions.sphere import position_km
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.operators.ranking import top_k_per_group
from rooftop_analytics.operators.spatial_joins import SearchGrid
from rooftop_analytics.operators.tile_search import TOLERANCE_KM, find_k_nearest
from rooftop_analytics.workspace import (
    CheckpointResult,
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_parquet,
    run_concurrently,
)

ROWS_PER_TASK = 100_000

# Tiles are much wider than the search radius so that few targets are replicated to multiple tiles.
_RADII_PER_TILE, _MIN_TILE_KM = 12, 40.0
_TILE_SPLIT_FACTOR = 4
_POINT_COLUMNS = ("latitude", "longitude")
_AXES = ("_x", "_y", "_z")


def with_nearest(
    points: DataFrame,
    targets: DataFrame,
    target_id: str,
    within_km: float,
    k: int = 1,
    by: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``nearest``: an array of up to ``k`` nearest targets within ``within_km``, sorted by distance.

    Both tables must have ``latitude`` and ``longitude``. A point only matches targets with the same
    values in the ``by`` columns. Each array element holds ``distance_km``, ``target_id`` and the
    target's remaining columns. Ties are broken by lowest ID. All point rows are preserved; those with
    invalid coordinates or no target in range get an empty array.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    details = [
        target_id,
        *(
            name
            for name in targets.columns
            if name not in {target_id, *_POINT_COLUMNS, *by}
        ),
    ]
    grid = SearchGrid(max(_RADII_PER_TILE * within_km, _MIN_TILE_KM))
    keys = [*by, "_tile"]
    pending, candidates = run_concurrently(
        points.sparkSession,
        lambda: checkpoint(
            grid.place(points).withColumn("_row", monotonically_increasing_id())
        ),
        lambda: checkpoint(grid.place_around(targets, within_km)),
    )

    results = []
    while True:
        tile_stats = _compute_tile_stats(
            pending, candidates, keys, rows_per_task, is_filtered=bool(results)
        )
        tile_points = lookup_join(pending, tile_stats, keys, null_safe=True)
        tile_candidates = lookup_join(candidates, tile_stats, keys, "inner")
        salted_points = tile_points.where("NOT _crowded").selectExpr(
            *pending.columns, "pmod(hash(_row), _n_tasks) AS _task"
        )
        salted_candidates = tile_candidates.where("NOT _crowded").selectExpr(
            *candidates.columns, "explode(sequence(0L, _n_tasks - 1)) AS _task"
        )
        results.append(
            _search_tasks(
                salted_points,
                salted_candidates,
                [*keys, "_task"],
                details,
                within_km,
                k,
            )
        )
        if not tile_stats.metrics["any_crowded"]:
            return reduce(DataFrame.union, results).select(*points.columns, "nearest")

        parent_candidates = tile_candidates.where("_crowded").select(
            *candidates.columns
        )
        if len(results) == 1:
            # Splitting cannot separate co-located targets, so keep only the k lowest IDs, which win any tie.
            parent_candidates = checkpoint(
                top_k_per_group(
                    parent_candidates, [*keys, *_POINT_COLUMNS], [target_id], k, "_rank"
                ).drop("_rank")
            )
        child_points = materialize_to_parquet(
            _split_tiles(tile_points.where("_crowded")).select(
                *pending.columns, "_parent"
            )
        )
        candidates = materialize_to_parquet(
            _prune_candidates(
                child_points, parent_candidates, by, target_id, within_km, k
            )
        )
        pending = child_points.drop("_parent")


def with_closest(
    points: DataFrame,
    targets: DataFrame,
    target_id: str,
    within_km: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the single nearest target as the struct ``closest``; null if none is in range. See ``with_nearest``."""
    joined = with_nearest(points, targets, target_id, within_km, 1, by)
    return joined.select(*points.columns, get("nearest", 0).alias("closest"))


def _compute_tile_stats(
    points: DataFrame,
    candidates: DataFrame,
    keys: list[str],
    rows_per_task: int,
    is_filtered: bool,
) -> CheckpointResult:
    """For each tile with points, compute their bounding box, the task count and whether to split the tile."""
    is_splittable = (
        "min(latitude) < max(latitude) OR min(longitude) < max(longitude)"
        if is_filtered
        else "true"
    )
    tile_stats = (
        points.select(*keys, *_POINT_COLUMNS, "_row")
        .unionByName(candidates.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            expr(f"ceil(count(_row) / {rows_per_task}) AS _n_tasks"),
            expr(
                f"count(*) - count(_row) > {rows_per_task} AND ({is_splittable}) AS _crowded"
            ),
            *(
                expr(f"{bound}({name}) AS _{bound}_{name}")
                for name in _POINT_COLUMNS
                for bound in ("min", "max")
            ),
        )
    )
    return checkpoint_with_metrics(
        tile_stats.where("_n_tasks > 0"), any_crowded=bool_or("_crowded")
    )


def _search_tasks(
    points: DataFrame,
    targets: DataFrame,
    keys: list[str],
    details: list[str],
    within_km: float,
    k: int,
) -> DataFrame:
    detail_types = {name: targets.schema[name].dataType for name in details}
    neighbour_schema = schemas.schema_of(distance_km=DoubleType(), **detail_types)
    output_schema = schemas.add_fields(
        points.schema, nearest=ArrayType(neighbour_schema)
    )

    def search_tile(tile_points: pa.Table, tile_targets: pa.Table) -> pa.Table:
        neighbours = find_k_nearest(tile_points, tile_targets, details, within_km, k)
        return tile_points.append_column("nearest", neighbours).cast(
            to_arrow_schema(output_schema)
        )

    return (
        points.groupBy(*keys)
        .cogroup(targets.groupBy(*keys))
        .applyInArrow(search_tile, output_schema)
    )


def _split_tiles(points: DataFrame) -> DataFrame:
    """Assign each point to a child ``_tile`` by subdividing the bounding box of the points in its ``_parent``."""
    buckets = (
        width_bucket(name, f"_min_{name}", f"_max_{name}", _TILE_SPLIT_FACTOR)
        for name in _POINT_COLUMNS
    )
    # Hash collisions are harmless: the colliding tiles just share their candidates.
    child_tile = xxhash64(
        "_parent", *(least(bucket, lit(_TILE_SPLIT_FACTOR)) for bucket in buckets)
    )
    return points.withColumnRenamed("_tile", "_parent").withColumn("_tile", child_tile)


def _prune_candidates(
    points: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    target_id: str,
    within_km: float,
    k: int,
) -> DataFrame:
    """Propagate candidates to child tiles, pruning those farther than ``k`` pivots from every point in the tile.

    Any ``k`` distinct candidates are valid pivots (the ``_leader`` columns). Taking the most central one from
    each of ``k`` hash buckets (``_team``) avoids a sort, so the tile-candidate pairs are only streamed.
    """
    cartesian = dict(zip(_AXES, position_km()))
    bounding_boxes = (
        points.withColumns(cartesian)
        .groupBy(*by, "_parent", "_tile")
        .agg(
            *(
                expr(f"(max({axis}) + min({axis})) / 2 AS _middle{axis}")
                for axis in _AXES
            ),
            *(expr(f"max({axis}) - min({axis}) AS _width{axis}") for axis in _AXES),
        )
    )
    parent_candidates = candidates.withColumnRenamed("_tile", "_parent").withColumns(
        cartesian | {"_team": pmod(F.hash(target_id), lit(k))}
    )
    # From here on, candidate coordinates are relative to the centre of the tile's bounding box.
    pairs = (
        lookup_join(parent_candidates, bounding_boxes, [*by, "_parent"], "inner")
        .withColumns(
            {axis: expr(f"coalesce({axis} - _middle{axis}, 0d)") for axis in _AXES}
        )
        .withColumn("_square", expr(_sum_over_axes("{a} * {a}")))
    )
    pivots = pairs.groupBy(*by, "_parent", "_tile").agg(
        *(
            expr(
                f"min_by({name}, if(_team = {bucket}, _square, NULL)) AS _leader{bucket}{name}"
            )
            for bucket in range(k)
            for name in (*_AXES, "_square")
        )
    )
    # The difference of two squared distances is linear in the point, so its minimum is at a corner of the box.
    min_squared_distance_diffs = [
        zeroifnull(
            expr(
                f"_square - {pivot}_square - {_sum_over_axes('abs({it}{a} - {a}) * _width{a}', it=pivot)}"
            )
        )
        for pivot in (f"_leader{bucket}" for bucket in range(k))
    ]
    tolerance = expr(_sum_over_axes("2 * abs({a}) + _width{a}")) * TOLERANCE_KM
    distance_to_box = sqrt(
        expr(_sum_over_axes("pow(greatest(abs({a}) - _width{a} * 0.5d, 0d), 2)"))
    )
    return (
        lookup_join(pairs, pivots, [*by, "_parent", "_tile"], "inner")
        .where(
            (reduce(least, min_squared_distance_diffs) <= tolerance)
            & (distance_to_box <= within_km + TOLERANCE_KM)
        )
        .select(*candidates.columns)
    )


def _sum_over_axes(template: str, **names: str) -> str:
    """Build a SQL expression that sums ``template`` over the axes, substituting each axis for ``{a}``."""
    return "(" + " + ".join(template.format(a=axis, **names) for axis in _AXES) + ")"
