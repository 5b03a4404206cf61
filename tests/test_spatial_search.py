"""Tests that compare grid-based spatial searches with a brute-force pairwise search."""

import math
import random

import pytest

from rooftop_analytics.operators import nearest
from rooftop_analytics.operators.spatial_joins import join_points_within_radius
from tests.builders import frame, great_circle_km

POINTS_SCHEMA = "id long, layer int, latitude double, longitude double"
CENTRES = [(40, -105), (51.8, 180), (89.9, 0), (-89.95, 90), (0, 0)]


def make_random_points(seed: int, n: int, spreads: list[float]) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for point_id in range(n):
        (latitude, longitude), spread = rng.choice(CENTRES), rng.choice(spreads)
        lon_offset = rng.uniform(-spread, spread) / math.cos(math.radians(latitude))
        latitude = max(-90.0, min(90.0, latitude + rng.uniform(-spread, spread)))
        rows.append(
            (
                point_id,
                rng.choice([1, 1, 1, 2]),
                latitude,
                (longitude + lon_offset + 180) % 360 - 180,
            )
        )
    return rows + [
        (n, None, 40.0, -105.0),
        (n + 1, 1, None, 0.0),
        (n + 2, 1, math.nan, 0.0),
        (n + 3, 1, 0.0, 360.0),
    ]


def find_targets_within(
    point: tuple, targets: list[tuple], radius_km: float
) -> list[tuple]:
    valid = [
        t
        for t in targets
        if all(
            p[2] is not None and abs(p[2]) <= 90 and abs(p[3]) <= 180
            for p in (point, t)
        )
    ]
    candidates = (
        (great_circle_km(*point[2:], *target[2:]), target[0]) for target in valid
    )
    return sorted(candidate for candidate in candidates if candidate[0] <= radius_km)


@pytest.mark.parametrize(
    ("k", "km", "rows_per_task"),
    [(1, 40, 100_000), (4, 40, 100_000), (2, 0.003, 100_000), (1, 40, 70), (3, 25, 70)],
)
def test_nearest_matches_brute_force(spark, k, km, rows_per_task):
    points = make_random_points(1, 900, [0, 1e-4, 0.7])
    targets = make_random_points(2, 1800, [0, 1e-4, 1e-4, 0.04])
    rows = nearest.with_nearest(
        frame(spark, POINTS_SCHEMA, points),
        frame(spark, POINTS_SCHEMA, targets),
        "id",
        km,
        k,
        ["layer"],
        rows_per_task,
    ).collect()
    assert sorted(row.id for row in rows) == [point[0] for point in points]
    for row in rows:
        expected = find_targets_within(
            points[row.id], [t for t in targets if row.layer and t[1] == row.layer], km
        )[:k]
        assert [target.id for target in row.nearest] == [
            target_id for _, target_id in expected
        ]
        assert [target.distance_km for target in row.nearest] == pytest.approx(
            [d for d, _ in expected], abs=1e-8
        )


def test_dense_cluster_is_split_across_tasks(spark, monkeypatch):
    max_sizes = []
    original_search_tasks = nearest._search_tasks

    def spy_search_tasks(points, targets, keys, *args):
        max_sizes.extend(
            df.groupBy(*keys).count().agg({"count": "max"}).first()[0] or 0
            for df in (points, targets)
        )
        return original_search_tasks(points, targets, keys, *args)

    monkeypatch.setattr(nearest, "_search_tasks", spy_search_tasks)
    coord_sql = "if(id % 3 = 0, 0, rand({}) / 1000) + 40 AS {}"
    skewed_df = spark.range(12_000).selectExpr(
        "id", coord_sql.format(1, "latitude"), coord_sql.format(2, "longitude")
    )
    actual = nearest.with_nearest(skewed_df, skewed_df, "id", 40, rows_per_task=1000)
    assert actual.filter("nearest[0].id = if(id % 3 = 0, 0, id)").count() == 12_000
    assert max(max_sizes) < 1200


def test_radius_join_matches_brute_force(spark):
    points = make_random_points(3, 300, [0, 0.5])
    targets = make_random_points(4, 300, [0.1, 0.5])
    rows = join_points_within_radius(
        frame(spark, POINTS_SCHEMA, points), frame(spark, POINTS_SCHEMA, targets), 25
    ).collect()
    expected = [
        (point[0], target_id)
        for point in points
        for _, target_id in find_targets_within(point, targets, 25)
    ]
    assert sorted((row.id, row.other.id) for row in rows) == sorted(expected)
