"""Tests on a dataset small enough to verify by hand, where the three estimation methods give different results."""

import pytest

from rooftop_analytics.queries import estimates, markets
from tests.builders import header, plane, write_tables

RING = "(-105 39.72, -104.98 39.72, -104.98 39.76, -105 39.76, -105 39.72)"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    columns = [
        "bldg_fid",
        "year",
        "zip",
        "state",
        "footprint_m2",
        "flatarea_m2",
        "slopearea_m2",
        "the_geom_4326",
    ]
    planes = [
        (1, 2005, "80202", "QA", 9000.0, 4000.0, 2000.0, f"POLYGON ({RING})"),
        (1, 2005, "80202", "QA", 9000.0, 3000.0, 1000.0, f"MULTIPOLYGON (({RING}))"),
        (2, 2005, "80202", "QA", 5000.0, 5000.0, None, "not wkt"),
        (3, 2005, "2108", "QB", 3000.0, 1000.0, 1000.0, None),
        (4, 2005, "99999", "QA", 2000.0, 500.0, 500.0, None),
        (5, 2006, "80202", "QA", 8000.0, 2500.0, 2500.0, "POINT (-105 39.75)"),
    ]
    ghi_thousands_by_year = {
        2005: [(8, 8), (9, 11), (10, 5)],
        2006: [(10, 10), (12, 12), (8, 9)],
    }
    return write_tables(
        tmp_path_factory.mktemp("example"),
        rooftop_planes=[
            plane(gid, **dict(zip(columns, values)))
            for gid, values in enumerate(planes, 1)
        ],
        sites=[(0, 39.75, -105.0), (1, 39.8, -104.9), (2, 39.7, -105.0)],
        ghi_matrix=[
            (site_id, year, [1000 * sample for sample in samples] * 1000)
            for year, site_samples in ghi_thousands_by_year.items()
            for site_id, samples in enumerate(site_samples)
        ],
        irradiance_files=[header(2005, 10.0), header(2006, 10.0)],
        zip_points=[("80202", 39.75, -105.0), ("02108", 42.36, -71.06)],
    )


def collect_estimates(estimates_df) -> dict:
    rows = estimates_df.collect()
    return {
        (r.year, r.zip, r.geohash): (
            r.tot_footprint_m2,
            r.tot_developable_area,
            r.solar_power,
        )
        for r in rows
    }


COMMON_EXPECTED_ESTIMATES = {
    (2005, "2108", "drt2"): (3000, 2000, None),
    (2005, "99999", None): (2000, 1000, None),
    (2006, "80202", "9xj6"): (8000, 5000, 11.0),
}


def test_zip_potential_uses_zip_point_geohash(spark, data_dir):
    expected = COMMON_EXPECTED_ESTIMATES | {
        (2005, "80202", "9xj6"): (23000, 15000, 27.0)
    }
    assert collect_estimates(estimates.zip_potential(spark, data_dir)) == expected


def test_zip_cell_potential_splits_zip_by_plane_geometry(spark, data_dir):
    expected_cells = {
        (2005, "80202", "9xj6"): (14000, 11000, 19.8),
        (2005, "80202", "9xj3"): (9000, 4000, 6.0),
    }
    assert (
        collect_estimates(estimates.zip_cell_potential(spark, data_dir))
        == COMMON_EXPECTED_ESTIMATES | expected_cells
    )


def test_plane_potential_averages_irradiance_across_years(spark, data_dir):
    actual = {
        row.gid: row.solar_power
        for row in estimates.plane_potential(spark, data_dir).collect()
    }
    assert actual == {1: 12.0, 2: 6.4, 3: None, 4: None, 5: None, 6: 10.0}


def test_lower_geohash_precision_aggregates_more_sites(spark, data_dir):
    actual = collect_estimates(estimates.zip_potential(spark, data_dir, precision=3))
    assert actual[2005, "80202", "9xj"] == (23000, 15000, 25.5)


def test_market_reports(spark, data_dir):
    states = markets.state_market_size(spark, data_dir).filter("year = 2005").collect()
    assert {row.state: row.solar_power for row in states} == {"QA": 27.0, "QB": None}
    zips = (
        markets.top_zips(spark, data_dir, k=2)
        .filter("year = 2005 AND scope = 'nation'")
        .collect()
    )
    assert {row.market_rank: row.zip for row in zips} == {1: "80202", 2: "2108"}
    slice_rows = markets.market_slice(
        spark, data_dir, year=2005, state="QB", city="Elsewhere"
    ).collect()
    assert sorted(row.selection for row in slice_rows) == [
        "state",
        "year",
        "year",
        "year",
    ]


@pytest.mark.parametrize("ranking", [markets.top_cities, markets.top_zips])
def test_rankings_over_all_years(spark, data_dir, ranking):
    [top_row] = (
        ranking(spark, data_dir, k=1, per_year=False)
        .filter("scope = 'nation'")
        .collect()
    )
    assert (top_row.year, top_row.solar_power) == (None, 27.0 + 11.0)
