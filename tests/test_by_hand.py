"""Test queries on small synthetic datasets against hand-calculated results.

Annual totals are integer multiples of 1e9 Wh/m2, so a roof's GWh equals its area times that multiple.
Geohash cells s000, s002 and s008 are adjacent, north-east of latitude 0, longitude 0.
"""

import math
from datetime import date

import pyarrow as pa
import pytest

from rooftop_analytics.queries.catalog import QUERIES
from tests.builders import (
    header,
    utc_timestamp,
    plane,
    reading,
    rectangle_ring,
    write_tables,
)
from tests.comparison import assert_same_rows

GIGA = 1e9
KM_PER_DEGREE = math.radians(6371)
ZIPS = [("00001", 0.1, 0.1), ("00002", 0.1, 0.5), ("00003", 0.1, 0.9)]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares all rows and columns."""

    def assert_query_result(
        name: str, expected: list[tuple], options: dict | None = None, **tables: list
    ) -> None:
        actual = QUERIES[name](
            spark,
            write_tables(tmp_path, **{"zip_points": ZIPS} | tables),
            **options or {},
        ).toArrow()
        expected_rows = [
            dict(zip(actual.column_names, row, strict=True)) for row in expected
        ]
        assert_same_rows(actual, pa.Table.from_pylist(expected_rows, actual.schema))

    return assert_query_result


def roof(
    gid: int,
    zip_code: str | None,
    area: float | None,
    point: tuple[float, float] = (0.1, 0.1),
    **overrides,
) -> dict:
    """Build a flat roof plane whose geometry is ``point``, given as (latitude, longitude)."""
    defaults = {
        "zip": zip_code,
        "flatarea_m2": area,
        "slopearea_m2": 0.0,
        "the_geom_4326": f"POINT ({point[1]} {point[0]})",
    }
    return plane(gid, **defaults | overrides)


def sun(*sites: tuple[float, float, dict[int, int]]) -> dict[str, list]:
    """Build the irradiance tables from (latitude, longitude, totals by year) tuples, one per site."""
    matrix_rows = [
        (site_id, year, [total])
        for site_id, site in enumerate(sites)
        for year, total in site[2].items()
    ]
    return {
        "sites": [(site_id, *site[:2]) for site_id, site in enumerate(sites)],
        "ghi_matrix": matrix_rows,
        "irradiance_files": [
            header(year, 1 / GIGA) for year in {year for _, year, _ in matrix_rows}
        ],
    }


def test_building_potential_deduplicates_planes_and_footprints(check):
    planes = [
        roof(1, "00001", 10, (0.1, 0.5), bldg_fid=7, footprint_m2=80.0),
        roof(1, "00001", 10, (0.1, 0.1), bldg_fid=7, footprint_m2=80.0),
        roof(2, "00003", 999, bldg_fid=7),
        roof(
            2,
            "00003",
            None,
            bldg_fid=7,
            slopearea_m2=5.0,
            delivered_at=utc_timestamp(2007),
        ),
        roof(3, "1", 4, bldg_fid=7, folder="birch_qa_05", the_geom_4326=None),
        roof(4, "00001", 50, bldg_fid=None),
    ]
    expected = [
        (
            "alder_qa_05",
            7,
            2005,
            "00001",
            "Alder",
            "QA",
            "s002",
            2,
            100,
            15,
            3 * GIGA,
            45,
        ),
        ("birch_qa_05", 7, 2005, "1", "Alder", "QA", "s000", 1, 100, 4, 2 * GIGA, 8),
    ]
    check(
        "building_potential",
        expected,
        rooftop_planes=planes,
        **sun((0.1, 0.1, {2005: 2}), (0.1, 0.5, {2005: 3})),
    )


def test_top_buildings_breaks_ties_by_id_and_computes_share_of_zip_total(check):
    planes = [
        roof(3, "00001", 40),
        roof(2, "00001", 40),
        roof(1, "00001", 20),
        roof(4, "00001", -9),
        roof(5, None, 70),
    ]
    expected = [
        (2005, "00001", 1, "alder_qa_05", 2, 40, 80, 0.4),
        (2005, "00001", 2, "alder_qa_05", 3, 40, 80, 0.4),
    ]
    check(
        "top_buildings",
        expected,
        {"k": 2},
        rooftop_planes=planes,
        **sun((0.1, 0.1, {2005: 2})),
    )


def test_empty_cells_are_imputed_from_neighbour_mean_for_five_iterations(check):
    zips = [*ZIPS, ("00004", 0.1, 2.6), ("00005", 0.1, 2.9)]
    expected = [
        (2005, "00001", "Alder", "QA", "s000", 10, 0, 2 * GIGA, 20),
        (2005, "00002", "Alder", "QA", "s002", 10, 1, 4 * GIGA, 40),
        (2005, "00004", "Alder", "QA", "s01b", 10, 5, 6 * GIGA, 60),
        (2005, "00005", "Alder", "QA", "s040", 10, None, None, None),
    ]
    planes = [roof(n, f"0000{n}", 10) for n in (1, 2, 4, 5)]
    sites = sun((0.1, 0.1, {2005: 2}), (0.1, 0.9, {2005: 6}))
    check(
        "neighbour_fill_potential",
        expected,
        rooftop_planes=planes,
        zip_points=zips,
        **sites,
    )


def test_monthly_potential_handles_leap_days_and_assigns_extra_samples_to_december(
    check,
):
    tables = sun((0.1, 0.1, {2008: 1}), (0.1, 0.2, {2008: 1}))
    tables["ghi_matrix"] = [(0, 2008, [2] * 368), (1, 2008, [None, 8])]
    means = [35, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 33]
    expected = [
        (2008, "00001", "Alder", "QA", month, mean * GIGA, mean * 10)
        for month, mean in enumerate(means, 1)
    ]
    check(
        "monthly_zip_potential",
        expected,
        rooftop_planes=[roof(1, "00001", 10, year=2008)],
        **tables,
    )


def test_weather_year_quantiles_are_interpolated(check):
    planes = [roof(1, "00001", 10, year=None), roof(2, "00002", 10)]
    sites = sun((0.1, 0.1, {2005: 8, 2006: 1, 2007: 4, 2008: 2}))
    check(
        "weather_year_range",
        [(None, "00001", "Alder", "QA", 4, 10, 13, 30, 80)],
        rooftop_planes=planes,
        **sites,
    )


def test_coverage_reports_first_matching_status(check):
    zip_areas = [
        (None, 1),
        ("", 2),
        ("77777", 4),
        ("00009", None),
        ("00002", None),
        ("1", None),
        *[("00001", 8)] * 2,
    ]
    statuses = [("no_zip", 2, 2, 3), ("unknown_zip", 1, 1, 4), ("no_point", 1, 1, None)]
    statuses += [
        ("no_irradiance", 1, 1, None),
        ("no_area", 1, 1, None),
        ("estimated", 1, 2, 16),
    ]
    tables = sun((0.1, 0.1, {2005: 2})) | {
        "rooftop_planes": [roof(1, *row) for row in zip_areas]
    }
    check(
        "estimate_coverage",
        [(2005, "QA", *row) for row in statuses],
        zip_points=[*ZIPS, ("00009",)],
        **tables,
    )


def test_location_methods_are_reconciled(check):
    planes = [
        roof(1, "00001", 10),
        roof(2, "00001", 10, (0.1, 0.5)),
        roof(3, "00001", 5, (0.1, 0.9)),
        roof(4, None, 1),
    ]
    expected = [(2005, "00001", "Alder", "QA", 3, 3, 2, 50, 80, 1.6)]
    expected += [(2005, None, "Alder", "QA", 1, 1, 1, None, 2, None)]
    check(
        "location_method_gap",
        expected,
        rooftop_planes=planes,
        **sun((0.1, 0.1, {2005: 2}), (0.1, 0.5, {2005: 6})),
    )


def test_higher_geohash_precision_estimates_fewer_zips(check):
    planes = [roof(1, "00001", 10), roof(2, "00002", 5)]
    sites = sun((0.1, 0.1, {2005: 2}), (0.1, 0.3, {2005: 4}))
    coarse = (2005, 2, 2, 1, 15, 45)
    fine = (2005, 2, 1, 1, 10, 20)
    expected = [
        (2, *coarse),
        (3, *coarse),
        (4, 2005, 2, 1, 1, 10, 30),
        (5, *fine),
        (6, *fine),
    ]
    check("precision_sweep", expected, rooftop_planes=planes, **sites)


def test_rollup_distinguishes_null_city_from_subtotal(check):
    planes = [roof(1, "00001", 30), roof(2, "1", 10), roof(3, "00001", 60, city=None)]
    expected = [
        ("nation", 2005, None, None, None, 100, 200, None),
        ("state", 2005, "QA", None, None, 100, 200, 1),
        ("city", 2005, "QA", "Alder", None, 40, 80, 0.4),
        ("city", 2005, "QA", None, None, 60, 120, 0.6),
        ("zip", 2005, "QA", "Alder", "00001", 30, 60, 0.75),
        ("zip", 2005, "QA", "Alder", "1", 10, 20, 0.25),
        ("zip", 2005, "QA", None, "00001", 60, 120, 1),
    ]
    check(
        "market_rollup", expected, rooftop_planes=planes, **sun((0.1, 0.1, {2005: 2}))
    )


def test_core_market_includes_zip_crossing_80_percent_cumulative_share(check):
    planes = [
        roof(1, "1", 70),
        roof(2, "01", 15),
        roof(3, "001", 15),
        roof(4, "0001", 0),
    ]
    expected = [
        (2005, "1", 70, 1, 0.7, True),
        (2005, "001", 15, 2, 0.85, True),
        (2005, "01", 15, 3, 1, False),
    ]
    check(
        "market_concentration",
        expected,
        rooftop_planes=planes,
        **sun((0.1, 0.1, {2005: 1})),
    )


def test_growth_is_decomposed_into_area_and_irradiance_factors(check):
    planes = [
        roof(1, "1", 10),
        roof(2, "1", 30, year=2009, folder="alder_qa_09"),
        roof(3, "1", 500, year=2009),
    ]
    expected = [
        ("QA", "Alder", 2005, 10, 40, None, None, None, None),
        ("QA", "Alder", 2009, 30, 60, 2005, 1.5, 3, 0.5),
    ]
    check(
        "city_market_change",
        expected,
        rooftop_planes=planes,
        **sun((0.1, 0.1, {2005: 4, 2009: 2})),
    )


def test_latest_survey_is_selected_by_folder_and_totals_are_weighted_equally(check):
    planes = [
        roof(1, "00001", 500, year=2014),
        *[roof(2, "1", 10, folder="alder_qa_09")] * 2,
        roof(3, "00001", 5, folder="birch_qa_05"),
        roof(4, None, 7, folder="birch_qa_05"),
    ]
    sites = sun((0.1, 0.1, {2005: 1, 2006: 7}), (0.1, 0.2, {2005: 1}))
    expected = [("00001", "s000", 2, 15, 3 * GIGA, 45), (None, None, 1, 7, None, None)]
    check("latest_survey_market", expected, rooftop_planes=planes, **sites)


def test_heatmap_aggregates_cells_without_zip_fallback(check):
    planes = [
        roof(1, "1", 10, (0.001, 0.001)),
        roof(2, "1", 5, (0.001, 0.002)),
        roof(3, "1", 99, the_geom_4326=None),
    ]
    expected = [(2005, "s000000"[:n], n, 2, 15, 30) for n in (4, 5, 6)]
    expected += [(2005, "s000000", 7, 1, 10, 20), (2005, "s000001", 7, 1, 5, 10)]
    check(
        "potential_heatmap",
        expected,
        rooftop_planes=planes,
        **sun((0.1, 0.1, {2005: 2})),
    )


def make_antimeridian_markets() -> dict[str, list]:
    """Build tables with four ZIPs spaced 22 km apart across the antimeridian; all but the second have roofs."""
    zips = [
        (f"0000{n}", 0.1, longitude)
        for n, longitude in enumerate([179.7, 179.9, -179.9, -179.7], 1)
    ]
    planes = [roof(1, "00001", 30), roof(3, "00003", 50), roof(4, "00004", 20)]
    sites = sun(*((0.1, longitude, {2005: 2}) for _, _, longitude in zips))
    return sites | {
        "zip_points": [*zips, ("00005", 50.0, 0.0), ("00006",)],
        "rooftop_planes": planes,
    }


def test_catchments_span_antimeridian(check):
    expected = [
        ("00001", 1, 30, 60),
        ("00002", 2, 80, 160),
        ("00003", 2, 70, 140),
        ("00004", 2, 70, 140),
    ]
    check(
        "catchment_market",
        [*expected, ("00005", 0, 0, 0)],
        **make_antimeridian_markets(),
    )


def test_depot_placement_covers_each_market_once_and_breaks_ties_by_lowest_zip(check):
    check(
        "depot_placement",
        [(1, "00002", 2, 160, 0.8), (2, "00003", 1, 40, 1)],
        **make_antimeridian_markets(),
    )


def test_site_counts_can_match_when_site_ids_differ(check):
    matrix_rows = [(1, 2005, [1, None]), (9, 2005, [1]), (1, 2006, [1, 1])]
    expected = [
        (2005, 2, 2, 1, 1, 1, True),
        (2006, 2, 1, 1, 0, 1, False),
        (2007, 2, 0, 2, 0, 0, False),
    ]
    files = [header(2005, n_steps=2), header(2007)]
    check(
        "site_count_check",
        expected,
        sites=[(1,), (2,)],
        ghi_matrix=matrix_rows,
        irradiance_files=files,
    )


def test_trend_weights_years_equally(check):
    sites = sun(
        (0.1, 0.1, {2005: 1, 2006: 4, 2009: 6}),
        (0.1, 0.2, {2005: 3}),
        (0.1, 0.5, {2005: 1, 2006: 9}),
    )
    check("cell_ghi_trend", [("s000", 3, 4 * GIGA, 2 * GIGA, 12 / 13 * GIGA)], **sites)


def test_cell_mean_error_uses_leave_one_out_predictions(check):
    sites = sun((0.1, 0.1, {2005: 2}), (0.1, 0.3, {2005: 4}), (0.1, 0.5, {2005: 6}))
    expected = [
        (3, 3, 3, 2 * GIGA, math.sqrt(6) * GIGA),
        (4, 3, 2, 2 * GIGA, 2 * GIGA),
        (5, 3, 0, None, None),
    ]
    check("cell_mean_error", expected, {"precisions": (3, 4, 5)}, **sites)


def test_null_ends_stuck_value_run_and_valid_range_is_inclusive(check):
    samples = [7, 7, None, 7, 7, 7, None, None, -1, 0, 20_000, 20_001]
    matrix_rows = [
        (1, 2005, samples),
        (2, 2005, [None]),
        (3, 2005, [5, 6]),
        (4, 2005, []),
    ]
    expected = [(1, 2005, 3, 1, 1, 7, 2, 3), (2, 2005, 1, 0, 0, 0, 1, 0)]
    expected += [(3, 2005, 0, 0, 0, 2, 0, 1), (4, 2005, 0, 0, 0, 0, 0, 0)]
    check(
        "irradiance_quality",
        expected,
        ghi_matrix=matrix_rows,
        irradiance_files=[header(2005, 2.0)],
    )


def test_exactly_ten_percent_deviation_from_median_is_not_an_outlier(check):
    totals = [89, 90, 98, 102, 110, 111]
    sites = sun(
        *((0.1, 0.1, {2005: total}) for total in totals),
        (0.1, 0.5, {2005: 1}),
        (0.1, 0.5, {2005: 3}),
    )
    expected = [
        (i, 2005, "s000", 6, n * GIGA, 100 * GIGA, n / 100, n in (89, 111))
        for i, n in enumerate(totals)
    ]
    expected += [
        (6, 2005, "s002", 2, GIGA, 2 * GIGA, 0.5, False),
        (7, 2005, "s002", 2, 3 * GIGA, 2 * GIGA, 1.5, False),
    ]
    check("site_outliers", expected, **sites)


def test_dark_spells_span_year_boundary(check):
    leap_year = [9000] * 364 + [200, 400, 2]
    next_year = [2998, 3000, 0, 0, None, 0, 0, -2, 0, 0, 0]
    expected = [(1, date(2008, 12, 30), 3, 1799), (1, date(2009, 1, 9), 3, 0)]
    files = [header(2008, 2.0), header(2009, 2.0)]
    check(
        "dark_spells",
        expected,
        ghi_matrix=[(1, 2008, leap_year), (1, 2009, next_year)],
        irradiance_files=files,
    )


def test_interpolation_weights_four_nearest_sites_by_inverse_squared_distance(check):
    totals = {0.1: 1, -0.1: 2, 0.2: 4, -0.2: 14, 0.3: 99}
    sites = sun(
        *((latitude, 0.0, {2005: total}) for latitude, total in totals.items()),
        (0.4, 0.0, {2006: 5}),
    )
    check(
        "zip_interpolated_ghi",
        [("1", 2005, 4, KM_PER_DEGREE / 10, 3 * GIGA)],
        zip_points=[("1", 0.0, 0.0)],
        **sites,
    )


def test_bounding_box_across_antimeridian_includes_both_sides_and_boundary(check):
    bbox = {
        "zip": "1",
        "bounds_south": 0.0,
        "bounds_north": 1.0,
        "bounds_west": 179.0,
        "bounds_east": -179.0,
    }
    sites = sun(
        (0.5, 179.0, {2005: 1}),
        (1.0, -179.5, {2005: 5}),
        (0.5, 0.0, {2005: 99}),
        (0.5, 181.0, {2005: 99}),
    )
    check(
        "zip_bounds_ghi",
        [("1", 2005, 2, 3 * GIGA, GIGA, 5 * GIGA)],
        zip_directory=[bbox],
        **sites,
    )


def test_gazetteer_merge_prefers_zip_points(check):
    points = [("00001", 0.1, 0.1), ("00002", math.nan, 0.0), ("00003",)]
    directory = [("00001", 1.1, 0.1), ("00002", 5.0, 6.0)]
    expected = [
        ("00001", 0.1, 0.1, "points", KM_PER_DEGREE, False, 2),
        ("00002", 5, 6, "directory", None, None, 0),
        ("00003", None, None, None, None, None, 0),
    ]
    planes = [roof(1, "1", 1), roof(1, "00001", 1), roof(2, "00002 ", 1)]
    check(
        "gazetteer_merge",
        expected,
        zip_points=points,
        zip_directory=directory,
        rooftop_planes=planes,
    )


def test_area_audit_compares_declared_area_to_polygon_area_excluding_holes(check):
    polygon_wkt = f"POLYGON ({rectangle_ring(10, 59.9998, 4e-4, 4e-4)}, {rectangle_ring(10.0001, 59.9999, 2e-4, 2e-4)})"
    polygon_m2 = 12e-8 * 111_195**2 / 2
    statuses = {660.0: "low", 670.0: "ok", 810.0: "ok", 820.0: "high", None: "missing"}
    planes = [roof(1, "1", area, the_geom_4326=polygon_wkt) for area in statuses] + [
        roof(2, "1", 5)
    ]
    expected = [
        (1, area, polygon_m2, area and area / polygon_m2, status)
        for area, status in statuses.items()
    ]
    check("outline_area_audit", expected, rooftop_planes=planes)


def test_roofs_are_connected_only_by_shared_vertices(check):
    rings = {
        5: "0 0, 2 0, 0 2, 0 0",
        3: "2.0 0e0, 4 0, 4 2, 2 0",
        9: "4 2, 5 2, 5 3, 4 2",
        1: "1 -1, 1 3, 1.5 3, 1 -1",
    }
    areas = {5: 5, 3: 3, 9: 9, 1: None}
    planes = [
        roof(gid, "1", areas[gid], the_geom_4326=f"POLYGON (({ring}))")
        for gid, ring in rings.items()
    ]
    planes.append(planes[0] | {"gid": 2, "folder": "alder_qa_09"})
    expected = [(gid, "alder_qa_05", 3, 3, 17) for gid in (3, 5, 9)]
    expected += [(1, "alder_qa_05", 1, 1, None), (2, "alder_qa_09", 2, 1, 5)]
    check("contiguous_roofs", expected, rooftop_planes=planes)


def test_dense_cells_connect_diagonally_across_antimeridian(check):
    areas = [(600, (0.01, 179.99)), (400, (0.02, 179.98)), (2000, (-0.01, -179.99))]
    areas += [(1500, (0.01, 0.01)), (999, (0.01, 0.05))]
    expected = [
        (2005, "xbpbp", 1000, "2pbpb", 2, 3000),
        (2005, "2pbpb", 2000, "2pbpb", 2, 3000),
    ]
    planes = [roof(1, "1", *row) for row in areas]
    check(
        "market_regions",
        [*expected, (2005, "s0000", 1500, "s0000", 1, 1500)],
        rooftop_planes=planes,
    )


def make_three_surveys() -> list[dict]:
    """Build planes for three surveys, positioned by their offset in metres north of the equator."""
    offsets_by_year = {
        "05": {1: 0, 2: 0, 3: 100},
        "07": {4: 2.9, 5: -1, 6: 103.1},
        "09": {7: 100},
    }
    return [
        roof(gid, "1", 1, (offset_m / KM_PER_DEGREE / 1000, 0), folder=f"alder_qa_{yy}")
        for yy, offsets in offsets_by_year.items()
        for gid, offset_m in offsets.items()
    ]


def test_planes_match_only_previous_survey_within_three_metres(check):
    second = ("alder_qa_07", "alder_qa_05")
    third = ("alder_qa_09", "alder_qa_07")
    expected = [
        (4, *second, 1, 2.9),
        (5, *second, 1, 1),
        (6, *second, None, None),
        (7, *third, None, None),
    ]
    check("resurvey_matches", expected, rooftop_planes=make_three_surveys())


def test_turnover_counts_matched_added_and_removed_planes(check):
    expected = [
        ("alder_qa_07", "alder_qa_05", 3, 2, 1, 2),
        ("alder_qa_09", "alder_qa_07", 1, 0, 1, 3),
    ]
    check("roof_turnover", expected, rooftop_planes=make_three_surveys())


def test_latest_reading_with_null_value_deletes_sample(check):
    feed = [
        reading(1, 0, 10),
        reading(1, 0, 10),
        reading(1, 1, 99),
        reading(1, 1, -4, days_late=5),
    ]
    feed += [
        reading(1, 2, None),
        reading(1, 2, 8),
        reading(1, 400, 99),
        reading(1, 400, None, days_late=2),
    ]
    feed += [
        reading(2, 3, 99),
        reading(2, 3, None, days_late=2),
        reading(1, 0, 99, 2014),
    ]
    expected = [(1, 2015, 3, 400, 7), (2, 2015, 0, 3, None)]
    check(
        "stream_site_totals",
        expected,
        readings=feed,
        irradiance_files=[header(2015, 2.0)],
    )


def test_weeks_start_on_monday_and_out_of_range_corrections_are_ignored(check):
    feed = [
        reading(0, 364, 100, 2014),
        reading(0, 3, 600),
        reading(0, 3, -999, days_late=9),
    ]
    feed += [
        reading(0, 4, 9000),
        reading(0, 4, 20_000, days_late=400),
        reading(5, 4, 2),
    ]
    tables = {
        "sites": [(0, 0.1, 0.1)],
        "irradiance_files": [header(2014), header(2015, 2.0)],
    }
    expected = [
        ("s000", date(2014, 12, 29), 2, 200),
        ("s000", date(2015, 1, 5), 1, 10_000),
    ]
    check("stream_cell_weekly_ghi", expected, readings=feed, **tables)


def test_point_in_polygon_includes_boundary_and_excludes_holes(check):
    boundaries = [
        ("00002", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"),
        (
            "00001",
            "MULTIPOLYGON (((4 0, 4 4, 8 0, 4 0)), ((2.5 2.5, 2.9 2.5, 2.9 2.9, 2.5 2.5)))",
        ),
        ("00000", "LINESTRING (0.1 0.1, 9 9)"),
    ]
    points = [(0.1, 0.1), (1, 2), (2, 2), (2.6, 2.8), (2, 4), (2, 6), (3, 7)]
    planes = [roof(gid, "2", 2**gid, point) for gid, point in enumerate(points)]
    planes += [
        roof(8, "1", 5, the_geom_4326=None),
        roof(9, "2", 999, folder="alder_qa_04"),
    ]
    expected = [
        ("00002", "00002", 2, 3, 2),
        ("00002", None, 2, 68, None),
        ("00002", "00001", 3, 56, None),
    ]
    tables = sun((0.1, 0.1, {2005: 1, 2006: 3})) | {
        "zip_boundaries": boundaries,
        "rooftop_planes": planes,
    }
    check("misfiled_market", [*expected, ("00001", None, 1, 5, 10)], **tables)


def test_typical_month_ignores_leap_days_and_breaks_ties_by_earliest_year(check):
    mixed_days = [1] * 14 + [2] * 14
    february_by_year = {
        2005: [1] * 28,
        2006: [2] * 27 + [None],
        2007: [1] * 21 + [2] * 7,
    }
    february_by_year |= {
        2008: [*mixed_days, -999],
        2009: mixed_days,
        2010: [1] * 7 + [2] * 21,
    }
    matrix_rows = [
        (1, year, [None] * 31 + days) for year, days in february_by_year.items()
    ]
    # The pooled CDF at 1 is 84/140 = 0.6, versus 0.5 for the selected year; the gap applies to half of its days.
    files = [header(year) for _, year, _ in matrix_rows]
    check(
        "typical_weather_year",
        [(1, 2, 5, 2008, 0.05, mixed_days, 42)],
        ghi_matrix=matrix_rows,
        irradiance_files=files,
    )
