"""Planar convex hulls of groups of points of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

_BUFFER_ROWS = 1_000_000
_MERGE_FAN_OUT = 64


def convex_hulls(points: DataFrame, key: str) -> DataFrame:
    """Compute the convex ``hull`` of finite ``x`` and ``y`` coordinates per ``key``, as a closed anticlockwise ring.

    Merging partial hulls gives the hull of all the points, so each task first reduces its partition
    to hull vertices. Only those vertices are shuffled and merged, in two stages.
    """
    points = points.select(key, "x", "y", lit(0).cast("long").alias("corner"))
    vertices = (
        points.mapInArrow(_reduce_to_hull_vertices, points.schema)
        .repartition(key, pmod(F.hash("x", "y"), lit(_MERGE_FAN_OUT)))
        .mapInArrow(_reduce_to_hull_vertices, points.schema)
        .repartition(key)
        .mapInArrow(_reduce_to_hull_vertices, points.schema)
    )
    return (
        vertices.groupBy(key)
        .agg(
            expr(
                "sort_array(collect_list(struct(corner, struct(x, y) AS at))).at AS corners"
            )
        )
        .selectExpr(key, "array_append(corners, corners[0]) AS hull")
    )


def ring_area(ring: str) -> Column:
    """Return the area of a closed anticlockwise ring."""
    return expr(
        f"aggregate({_cross_products_sql(ring, f'{ring}[0].x', f'{ring}[0].y')}, 0d, (a, b) -> a + b) / 2"
    )


def hull_contains(hull: str, x: str, y: str) -> Column:
    """Return whether a point lies inside a hull or on its boundary."""
    return expr(f"array_min({_cross_products_sql(hull, x, y)}) >= 0")


def ring_wkt(ring: str) -> Column:
    return expr(
        f"concat('POLYGON ((', array_join(transform({ring}, v -> concat(v.x, ' ', v.y)), ', '), '))')"
    )


def _cross_products_sql(ring: str, x: str, y: str) -> str:
    """Return SQL for twice the signed area of the triangle that each edge forms with a point."""
    return f"""zip_with(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring})),
        (a, b) -> (b.x - a.x) * ({y} - a.y) - (b.y - a.y) * ({x} - a.x))"""


def _reduce_to_hull_vertices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, n_new_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_new_rows += batch.num_rows
        if n_new_rows >= _BUFFER_ROWS:
            buffer = [_find_hull_vertices(pa.concat_batches(buffer))]
            n_new_rows = 0
    if buffer:
        yield _find_hull_vertices(pa.concat_batches(buffer))


def _find_hull_vertices(points: pa.RecordBatch) -> pa.RecordBatch:
    """Run Andrew's monotone chain on all groups at once, removing every concave or collinear vertex in each pass."""
    group = np.asarray(
        points.column(0).dictionary_encode(null_encoding="encode").indices
    )
    x = np.asarray(points["x"])
    y = np.asarray(points["y"])
    order = np.lexsort((y, x, group))
    order = order[
        np.r_[True, (np.diff([group[order], x[order], y[order]]) != 0).any(axis=0)]
    ]

    half_hulls = []
    for chain in (order, order[::-1]):
        while True:
            a, b, c = chain[:-2], chain[1:-1], chain[2:]
            cross_product = (x[b] - x[a]) * (y[c] - y[a]) - (y[b] - y[a]) * (
                x[c] - x[a]
            )
            non_convex = np.flatnonzero((cross_product <= 0) & (group[a] == group[c]))
            if not non_convex.size:
                break
            chain = np.delete(chain, non_convex + 1)
        half_hulls.append(chain)
    vertex_indices, ring_positions = np.unique(
        np.concatenate(half_hulls), return_index=True
    )
    return points.take(vertex_indices).set_column(
        3, points.field(3), pa.array(ring_positions)
    )
