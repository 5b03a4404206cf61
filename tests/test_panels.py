"""Tests for panel layouts: expected panel counts and containment of every panel in its roof outline."""

import cmath
import itertools
import math
import re
from collections import Counter

import pytest

from rooftop_analytics import schemas
from rooftop_analytics.functions.panels import Panel
from rooftop_analytics.functions.sphere import METRES_PER_DEGREE
from rooftop_analytics.operators.panel_fitting import compute_plane_layouts
from rooftop_analytics.queries import roofs
from tests.builders import frame, plane, read_rows

TOLERANCE_M = 1e-4


def outline(*rings: list[complex], degrees: float = 0) -> str:
    """Build a WKT polygon from rings in metres, rotated about its first vertex, which must be 0."""

    def format_vertex(point: complex) -> str:
        point *= cmath.rect(1 / METRES_PER_DEGREE, math.radians(degrees))
        return f"{point.real / math.cos(math.radians(60)) - 105!r} {point.imag + 60!r}"

    return (
        "POLYGON ("
        + ", ".join(
            f"({', '.join(map(format_vertex, [*ring, ring[0]]))})" for ring in rings
        )
        + ")"
    )


def box(width: float, height: float, origin: complex = 0) -> list[complex]:
    return [
        origin,
        origin + width,
        origin + complex(width, height),
        origin + height * 1j,
    ]


def collect_layouts(spark, wkts: list[str | None], panel: Panel) -> list:
    planes = frame(
        spark,
        schemas.ROOFTOP_PLANES_SCHEMA,
        [plane(gid, the_geom_4326=wkt) for gid, wkt in enumerate(wkts)],
    )
    return sorted(compute_plane_layouts(planes, panel).collect())


def test_panel_counts_match_known_values(spark):
    cases = {
        outline(box(10, 4)): 20,
        outline(box(10, 4), degrees=37): 20,
        outline(box(10, 3)): 15,
        outline(box(2, 1)): 1,
        outline(box(1.9, 1.9)): 0,
        outline(box(10, 4), box(0.2, 0.2, 4.4 + 0.4j)): 19,
        outline([0, 10, 10 + 2j, 2 + 2j, 2 + 6j, 6j]): 14,
        outline([0, 5, 9]): 0,
        outline(box(3000, 2000)): 3_000_000,
        outline(box(30_000, 10)): 150_000,
        outline(box(300_000, 200_000)): 30_000_000_000,
        "POLYGON ((39 -105, 39.0001 -105, 39 -105.0001, 39 -105))": None,
        "LINESTRING (0 0, 1 1)": None,
        "n/a": None,
        None: None,
    }
    assert [
        row.n_panels for row in collect_layouts(spark, list(cases), Panel(1, 2))
    ] == list(cases.values())


@pytest.mark.parametrize("apart", [3400j, 6000j, -4_000_000j])
def test_multipolygon_layout_is_sum_of_parts_at_any_distance(spark, apart):
    parts = [outline(box(20.5, 9.5), degrees=20), outline(box(14.5, 12.5, apart))]
    multipolygon = (
        "MULTIPOLYGON ("
        + ", ".join(part.removeprefix("POLYGON ") for part in parts)
        + ")"
    )
    first, second, combined = collect_layouts(spark, [*parts, multipolygon], Panel())
    assert first.n_panels > 0 < second.n_panels
    assert (combined.n_panels, combined.runs) == (
        first.n_panels + second.n_panels,
        first.runs + second.runs,
    )


def test_clearance_is_applied_on_every_side(spark):
    [layout] = collect_layouts(
        spark, [outline(box(11, 5))], Panel(1, 2, clearance_m=0.5)
    )
    assert (layout.n_panels, layout.panel_m2) == (20, 40)


def segment_intersects_box(
    a: complex, b: complex, box_min: complex, box_max: complex
) -> bool:
    """Return whether the segment from ``a`` to ``b`` intersects an axis-aligned rectangle."""
    t_enter, t_exit = 0.0, 1.0
    for axis in ("real", "imag"):
        start, delta, axis_min, axis_max = (
            getattr(value, axis) for value in (a, b - a, box_min, box_max)
        )
        if delta == 0 and not axis_min <= start <= axis_max:
            return False
        if delta:
            t_near, t_far = sorted(
                ((axis_min - start) / delta, (axis_max - start) / delta)
            )
            t_enter = max(t_enter, t_near)
            t_exit = min(t_exit, t_far)
    return t_enter <= t_exit


def is_inside(point: complex, edges: list[tuple]) -> bool:
    crossings = [
        (a, b) for a, b in edges if (a.imag <= point.imag) != (b.imag <= point.imag)
    ]
    return (
        sum(
            (a + (b - a) * (point - a).imag / (b - a).imag).real < point.real
            for a, b in crossings
        )
        % 2
        == 1
    )


@pytest.mark.parametrize("panel", [Panel(), Panel(0.8, 1.2, clearance_m=0.3)])
def test_panels_are_within_outline_and_do_not_overlap(spark, sample_dir, panel):
    wkts = [
        row["the_geom_4326"] or ""
        for row in read_rows(sample_dir, "rooftop_planes")[::23]
    ]
    wkts = [
        f"POLYGON {part}"
        for wkt in wkts
        for part in re.findall(r"\(\([^()]+\)(?:, \([^()]+\))*\)", wkt)
    ]
    layouts = [row for row in collect_layouts(spark, wkts, panel) if row.n_panels]
    assert len(layouts) > 0.9 * len(wkts)
    for layout in layouts:
        rings = re.findall(r"\(([^()]+)\)", wkts[layout.gid])
        rings = [
            [complex(*map(float, vertex.split())) for vertex in ring.split(",")]
            for ring in rings
        ]
        [(row_angle, orientation)] = {
            (run.row_angle, run.orientation) for run in layout.runs
        }
        origin, scaled_rotation = rings[0][0], cmath.rect(
            METRES_PER_DEGREE, -math.radians(row_angle)
        )
        run_starts = [complex(run.longitude, run.latitude) for run in layout.runs]
        lon_scale = math.cos(math.radians(origin.imag))
        run_starts, *rings = (
            [
                complex((point - origin).real * lon_scale, (point - origin).imag)
                * scaled_rotation
                for point in path
            ]
            for path in (run_starts, *rings)
        )
        edges = [edge for ring in rings for edge in itertools.pairwise(ring)]
        width, depth = sorted(
            (panel.width_m, panel.length_m), reverse=orientation == "landscape"
        )
        run_boxes = [
            (low, low + complex(width * run.n_panels, depth))
            for low, run in zip(run_starts, layout.runs)
        ]
        margin = (panel.clearance_m - TOLERANCE_M) * (1 + 1j)

        assert sum(run.n_panels for run in layout.runs) == layout.n_panels
        for low, high in run_boxes:
            assert is_inside((low + high) / 2, edges)
            assert not any(
                segment_intersects_box(a, b, low - margin, high + margin)
                for a, b in edges
            )
        for (low, high), (other_low, other_high) in itertools.combinations(
            run_boxes, 2
        ):
            overlaps = (high - other_low, other_high - low)
            assert (
                min(min(overlap.real, overlap.imag) for overlap in overlaps)
                < TOLERANCE_M
            )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_zip_totals_count_each_current_plane_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = roofs.panel_layout(spark, data_dir).collect()
    assert sorted(row.gid for row in rows) == sorted(
        {p["gid"] for p in read_rows(data_dir, "rooftop_planes")}
    )
    assert all(
        (row.n_panels or 0) == sum(run.n_panels for run in row.runs or [])
        for row in rows
    )
    totals = Counter()
    for row in rows:
        totals[row.year, row.zip] += row.n_panels or 0
    assert all((row.zip_panels or 0) == totals[row.year, row.zip] for row in rows)
    capacities = roofs.zip_panel_capacity(spark, data_dir).collect()
    assert {(row.year, row.zip): row.n_panels or 0 for row in capacities} == dict(
        totals
    )


def test_panels_cover_most_of_the_roof_area(spark, sample_dir):
    areas = roofs.outline_area_audit(spark, sample_dir).dropDuplicates(["gid"])
    coverage = roofs.panel_layout(spark, sample_dir).join(areas, "gid")
    assert coverage.filter("panel_m2 > outline_m2").isEmpty()
    assert coverage.selectExpr("avg(panel_m2 / outline_m2)").first()[0] > 0.65
