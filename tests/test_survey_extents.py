"""Tests that compare survey convex hulls with a gift-wrapping (Jarvis march) reference implementation."""

import re
from collections import defaultdict

import pyarrow as pa
import pytest

from rooftop_analytics.operators import hulls
from rooftop_analytics.queries import plain_sql, roofs
from tests.builders import plane, write_tables
from tests.comparison import run_sql


def turn(a, b, c) -> float:
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def reference_convex_hull(points: set) -> list:
    ring = [min(points)]
    while len(ring) == 1 or ring[-1] != ring[0]:
        current = candidate = ring[-1]
        for point in points:
            is_further = abs(complex(*point) - complex(*current)) > abs(
                complex(*candidate) - complex(*current)
            )
            if turn(current, candidate, point) < 0 or (
                turn(current, candidate, point) == 0 and is_further
            ):
                candidate = point
        ring.append(candidate)
    return ring


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_extents_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = defaultdict(set)
    zips_with_roofs = defaultdict(set)
    for row in run_sql(
        plain_sql.build_statement("located_planes"), data_dir
    ).to_pylist():
        zips_with_roofs[row["folder"]].add(row["padded_zip"])
        if row["has_centroid"]:
            points[row["folder"]].add((row["longitude"], row["latitude"]))
    zips = run_sql(plain_sql.build_statement("zip_cells"), data_dir).to_pylist()

    extents = {
        row.folder: row for row in roofs.survey_extents(spark, data_dir).collect()
    }
    rings = {
        folder: ring
        for folder, ring in ((f, reference_convex_hull(p)) for f, p in points.items())
        if len(ring) > 3
    }
    assert extents.keys() == rings.keys()
    for folder, ring in rings.items():
        edges = list(zip(ring, ring[1:]))
        zips_inside = {
            z["zip"]
            for z in zips
            if all(turn(a, b, (z["longitude"], z["latitude"])) >= 0 for a, b in edges)
        }
        assert extents[folder].hull_area_deg2 == pytest.approx(
            sum(turn(ring[0], a, b) for a, b in edges) / 2
        )
        assert extents[folder].n_zips_inside == len(zips_inside)
        assert extents[folder].n_zips_without_roofs == len(
            zips_inside - zips_with_roofs[folder]
        )


def test_boundary_points_count_as_inside_and_collinear_surveys_have_no_extent(
    spark, tmp_path
):
    square = [(0, 0), (2, 0), (4, 0), (4, 4), (0, 4), (1, 1), (4, 4)]
    planes = [
        plane(1, the_geom_4326=f"POINT ({x} {y})", folder="square_qa_05", zip="1")
        for x, y in square
    ]
    planes += [
        plane(2, the_geom_4326=f"POINT ({n} {n})", folder="line_qa_05")
        for n in range(4)
    ]
    zips = [
        ("00001", 0.0, 0.0),
        ("00002", 4.0, 3.0),
        ("00003", 2.0, 2.0),
        ("00004", 4.001, 3.0),
    ]
    [extent] = roofs.survey_extents(
        spark, write_tables(tmp_path, rooftop_planes=planes, zip_points=zips)
    ).collect()
    assert extent[2:] == (16, 3, 2)
    assert (
        re.sub(r"\.0\b", "", extent.hull_wkt) == "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"
    )


def test_reducing_batches_preserves_hull_vertices(monkeypatch):
    monkeypatch.setattr(hulls, "_BUFFER_ROWS", 10)
    rows = [
        {"key": None, "x": float(n % 7), "y": float(n % 11), "corner": 0}
        for n in range(77)
    ]
    [hull] = hulls._reduce_to_hull_vertices(
        iter(pa.Table.from_pylist(rows).to_batches(6))
    )
    assert [(row["x"], row["y"]) for row in hull.sort_by("corner").to_pylist()] == [
        (0, 0),
        (6, 0),
        (6, 10),
        (0, 10),
    ]
