import math
import random
from fractions import Fraction

import pytest

from rooftop_analytics.operators import outlines
from tests.builders import frame

TWO_PART_MULTIPOLYGON = (
    "MULTIPOLYGON (((0 2, 2 2, 2 4, 0 4, 0 2)), ((4 0, 5 0, 5 1, 4 1, 4 0)))"
)

CENTROIDS = {
    "POLYGON ((0 0, 2 0, 2 1, 1 1, 1 2, 0 2, 0 0))": (5 / 6, 5 / 6),
    "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))": (
        61 / 30,
        61 / 30,
    ),
    "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))": (
        61 / 30,
        61 / 30,
    ),
    TWO_PART_MULTIPOLYGON: (1.7, 2.5),
    " polygon\t( (0 0 ,\n3e0 +0,.0 3., -0 0) ) ": (1, 1),
    "POLYGON ((0 1, 1 1, 4 1, 0 1))": (2, 1),
    "POLYGON ((.1 .1, .7 .1, .7 .3, .1 .3, .1 .1), (.7 .3, .7 .1, .1 .1, .1 .3, .7 .3))": (
        0.4,
        0.2,
    ),
    "POLYGON ((7 8, 7 8, 7 8, 7 8))": (7, 8),
    "LINESTRING (0 0, 2 0, 2 1)": (4 / 3, 1 / 6),
    "LINESTRING (0 0, 3 0, 3 4, 0 0)": (2, 1.5),
    "MULTILINESTRING ((0 0, 1 0), (0 4, 3 4))": (1.25, 3),
    "MULTILINESTRING ((0 0, 0 0), (2 4, 2 4))": (1, 2),
    "POINT (500 -100)": (500, -100),
    "MULTIPOINT (0 0, 1 0, 5 3)": (2, 1),
    "MULTIPOINT ((0 0), (1 0), (5 3))": (2, 1),
}

# Synthetic WKT that is deliberately malformed or unsupported.
INVALID_WKT = [
    None,
    "",
    "POINT",
    "POINT ()",
    "POINT (1)",
    "POINT (1 2 3)",
    "POINT (1 2, 3 4)",
    "POINT (1-2)",
    "POINT (nan 2)",
    "POINT (1e999 2)",
    "POINT (1 2) x",
    "POINT (１ ２)",
    "POLYGON EMPTY",
    "POLYGON (0 0, 1 0, 1 1, 0 0)",
    "POLYGON ((0 0, 1 0, 0 0))",
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",
    "POLYGON ((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 2 2, 1 2))",
    "POLYGON ((0 0, 1 0, 1 1, 0 0)",
    "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
    "LINESTRING (0 0)",
    "GEOMETRYCOLLECTION (POINT (1 2))",
]


def collect_points(spark, wkts, operator=outlines.with_centroids) -> dict:
    rows = operator(
        frame(spark, "the_geom_4326 string", [(wkt,) for wkt in wkts])
    ).collect()
    return {row.the_geom_4326: (row.longitude, row.latitude) for row in rows}


def polygon(ring) -> str:
    return "POLYGON ((" + ", ".join(f"{x!r} {y!r}" for x, y in [*ring, ring[0]]) + "))"


def exact_centroid(ring) -> tuple[float, float]:
    vertices = [(Fraction(x), Fraction(y)) for x, y in ring]
    edges = [
        (a, b, a[0] * b[1] - b[0] * a[1])
        for a, b in zip(vertices, vertices[1:] + vertices[:1])
    ]
    weight = 3 * sum(cross for _, _, cross in edges)
    return tuple(
        float(sum((a[axis] + b[axis]) * cross for a, b, cross in edges) / weight)
        for axis in (0, 1)
    )


def test_computes_centroids_for_each_geometry_type_and_null_for_invalid_wkt(spark):
    actual = collect_points(spark, [*CENTROIDS, *INVALID_WKT])
    for wkt, centroid in CENTROIDS.items():
        assert actual[wkt] == pytest.approx(centroid), wkt
    assert {wkt for wkt, point in actual.items() if point == (None, None)} == set(
        INVALID_WKT
    )


def test_small_polygon_centroids_are_accurate_for_any_start_vertex_and_winding_order(
    spark,
):
    rng, expected = random.Random(1), {}
    for _ in range(100):
        angles = sorted(rng.uniform(0, math.tau) for _ in range(rng.randint(5, 12)))
        radii = [rng.uniform(2e-5, 9e-5) for _ in angles]
        ring = [
            (-122.4 + r * math.cos(angle), 47.6 + r * math.sin(angle))
            for angle, r in zip(angles, radii)
        ]
        for variant in (ring, ring[::-1], ring[3:] + ring[:3]):
            expected[polygon(variant)] = exact_centroid(ring)
    for wkt, centroid in collect_points(spark, expected).items():
        assert centroid == pytest.approx(expected[wkt], rel=0, abs=1e-13)


def test_diagonal_zero_area_rings_use_length_weighted_centroids(spark):
    rng, expected = random.Random(3), {}
    for _ in range(300):
        x, y, dx, dy = (
            Fraction(rng.randint(-n, n), 10**7)
            for n in (179 * 10**7, 80 * 10**7, 99, 99)
        )
        steps = rng.sample(range(30), rng.randint(3, 7))
        segments = list(zip(steps, steps[1:] + steps[:1]))
        mean_step = Fraction(
            sum(abs(a - b) * (a + b) for a, b in segments),
            sum(2 * abs(a - b) for a, b in segments),
        )
        ring = [(float(x + step * dx), float(y + step * dy)) for step in steps]
        for shifted_ring in (ring[start:] + ring[:start] for start in range(len(ring))):
            for variant in (shifted_ring, shifted_ring[::-1]):
                expected[polygon(variant)] = float(x + mean_step * dx), float(
                    y + mean_step * dy
                )
    for wkt, centroid in collect_points(spark, expected).items():
        assert centroid == pytest.approx(expected[wkt], rel=0, abs=1e-12)
    planes = frame(
        spark,
        "gid long, flatarea_m2 double, the_geom_4326 string",
        [(1, 1.0, wkt) for wkt in expected],
    )
    assert outlines.audit_areas(planes).isEmpty()


def test_sliver_polygon_uses_area_weighted_centroid(spark):
    ring = [(-94.64, 42.12), (-94.6399, 42.1201), (-94.6399, 42.1201 + 1e-10)]
    assert collect_points(spark, [polygon(ring)])[polygon(ring)] == pytest.approx(
        exact_centroid(ring), rel=0, abs=1e-12
    )


def test_very_long_wkt_is_fully_parsed(spark):
    ring = [
        (3 + math.cos(math.tau * i / 50_000), 4 + math.sin(math.tau * i / 50_000))
        for i in range(50_000)
    ]
    wkt = polygon(ring)
    actual = collect_points(spark, [wkt, wkt[:-1]])
    assert actual[wkt] == pytest.approx((3, 4))
    assert actual[wkt[:-1]] == (None, None)


def test_fuzzed_wkt_does_not_fail_the_job(spark):
    rng, fuzzed_wkts = random.Random(2), set()
    for wkt in list(CENTROIDS) * 300:
        pos = rng.randrange(len(wkt))
        fuzzed_wkts.add(
            wkt[:pos]
            + rng.choice(["", *"(), .-+eE9\t\x0b\0é"])
            + wkt[pos + rng.randint(0, 2) :]
        )
    assert len(collect_points(spark, fuzzed_wkts)) == len(fuzzed_wkts)


def test_only_multipolygons_are_anchored_at_bounding_box_corner(spark):
    single_part = "MULTIPOLYGON (((1 2, 4 2, 1 5, 1 2)))"
    triangle = "POLYGON ((1 2, 4 2, 1 5, 1 2))"
    actual = collect_points(
        spark, [TWO_PART_MULTIPOLYGON, single_part, triangle], outlines.with_anchors
    )
    assert actual == {
        TWO_PART_MULTIPOLYGON: (0, 0),
        single_part: (1, 2),
        triangle: (2, 3),
    }
