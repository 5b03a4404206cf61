import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftop_analytics.functions.geohash import ALPHABET, GeohashGrid, geohash
from tests.builders import frame

POINTS_SCHEMA = "latitude double, longitude double"


def reference_geohash(latitude: float, longitude: float) -> str:
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for bit_index in range(60):
        bounds = ranges[bit_index % 2]
        value = (longitude, latitude)[bit_index % 2]
        is_upper = value > sum(bounds) / 2
        bounds[not is_upper] = sum(bounds) / 2
        bits += "01"[is_upper]
    return "".join(ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, 60, 5))


@st.composite
def coordinates(draw, limit: int) -> float:
    """Generate coordinates biased towards cell boundaries at any precision and their adjacent floats."""
    n_divisions = 2 ** draw(st.integers(0, 29))
    boundary = limit * draw(st.integers(-n_divisions, n_divisions)) / n_divisions
    adjacent = (
        [math.nextafter(boundary, direction) for direction in (-limit, limit)]
        if boundary
        else [-1e-300, 1e-300]
    )
    return draw(
        st.sampled_from(
            [boundary, *adjacent, draw(st.integers(-(10**9), 10**9)) * limit / 10**9]
        )
    )


@pytest.mark.parametrize(
    ("latitude", "longitude", "cell"),
    [
        (42.6, -5.6, "ezs42"),
        (57.64911, 10.40744, "u4pruydqqvj"),
        (0.0, 0.0, "7zzz"),
        (90.0, 180.0, "zzzz"),
        (-90.0, -180.0, "0000"),
    ],
)
def test_encodes_known_geohashes(spark, latitude, longitude, cell):
    assert (
        frame(spark, POINTS_SCHEMA, [(latitude, longitude)])
        .select(geohash(precision=len(cell)))
        .first()[0]
        == cell
    )


def test_invalid_coordinates_return_null(spark):
    rows = [
        (None, 0.0),
        (0.0, None),
        (math.nan, 0.0),
        (0.0, math.inf),
        (90.000001, 0.0),
        (0.0, -180.5),
    ]
    assert {
        row[0] for row in frame(spark, POINTS_SCHEMA, rows).select(geohash()).collect()
    } == {None}


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(coordinates(90), coordinates(180)), min_size=40, max_size=60))
def test_geohash_matches_bisection_at_every_precision(spark, points):
    geohash_cols = [geohash(precision=precision) for precision in range(1, 13)]
    for latitude, longitude, *actual in (
        frame(spark, POINTS_SCHEMA, points).select("*", *geohash_cols).collect()
    ):
        assert actual == [
            reference_geohash(latitude, longitude)[:precision]
            for precision in range(1, 13)
        ]


@pytest.mark.parametrize("precision", [1, 4, 5, 12])
def test_decodes_grid_row_and_column_from_geohash(spark, precision):
    grid = GeohashGrid(precision)
    points_df = frame(
        spark,
        POINTS_SCHEMA,
        [(-90.0, -180.0), (90.0, 180.0), (39.75, -105.0), (-12.3, 45.6)],
    )
    geohashed_df = points_df.withColumn("geohash", geohash(precision=precision))
    for row in geohashed_df.select(
        grid.row(), grid.column(), grid.row_of(), grid.column_of()
    ).collect():
        assert row[:2] == row[2:]


@pytest.mark.parametrize("precision", [0, 13])
def test_rejects_out_of_range_precision(precision):
    with pytest.raises(ValueError, match="precision"):
        GeohashGrid(precision)
