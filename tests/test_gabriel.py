import numpy as np

from rooftop_analytics.operators.gabriel import gabriel_edges
from tests.builders import frame

POINTS_SCHEMA = (
    "town string, node long, latitude double, longitude double, x double, y double"
)


def test_gabriel_edges_match_brute_force(spark):
    rng = np.random.default_rng(0)
    points_by_town = {
        "clusters": np.repeat(rng.random((8, 2)), 40, axis=0)
        + rng.normal(0, 0.005, (320, 2)),
        "scattered": rng.random((150, 2)),
        "grids": np.array(
            [(x + offset, y) for offset in (0, 50) for x in range(6) for y in range(6)]
        )
        / 100,
        "line": np.array([(x + offset, 0) for offset in (0, 500) for x in range(30)])
        / 100,
        "pair": rng.random((2, 2)),
        "single": rng.random((1, 2)),
    }
    rows, expected = [], []
    for town, points in points_by_town.items():
        first_id = len(rows)
        rows += [
            (town, first_id + i, y, x, x, y) for i, (x, y) in enumerate(points.tolist())
        ]
        for a in range(len(points)):
            is_blocked = (
                ((points - points[a]) * (points - points[:, None])).sum(axis=2) < 0
            ).any(axis=1)
            expected += [
                (first_id + a, first_id + b)
                for b in range(a + 1, len(points))
                if not is_blocked[b]
            ]
    assert (
        sorted(
            map(
                tuple,
                gabriel_edges(frame(spark, POINTS_SCHEMA, rows), ["town"]).collect(),
            )
        )
        == expected
    )


def test_empty_input_returns_no_edges(spark):
    assert gabriel_edges(frame(spark, POINTS_SCHEMA, []), ["town"]).isEmpty()
