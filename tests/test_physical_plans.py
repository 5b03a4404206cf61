"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from rooftop_analytics.operators import market
from rooftop_analytics.queries.catalog import QUERIES
from rooftop_analytics.sinks.parquet import write_dataset
from tests.builders import utc_timestamp, plane, write_tables


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(query) -> str:
        (
            QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return explain


def test_zip_potential_prunes_geometry_column_and_uses_no_python_udfs(plan_of):
    plan = plan_of("zip_potential")
    assert "the_geom_4326" not in plan and "Python" not in plan
    assert plan.count("FileScan") == 5
    assert "partial_sum(flatarea_m2" in plan


@pytest.mark.parametrize(
    "name", ["plane_potential", "geometries_to_cells", "outline_area_audit"]
)
def test_per_plane_queries_parse_wkt_once_without_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search(r"\bExchange", plan)


@pytest.mark.parametrize("name", ["top_cities", "top_zips", "top_buildings"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_year_filter_is_pushed_down_to_both_large_scans(plan_of):
    scans = [
        line
        for line in plan_of("market_slice").splitlines()
        if re.search("rooftop_planes|ghi_matrix", line)
    ]
    assert len(scans) == 2 and all("EqualTo(year,2005)" in scan for scan in scans)


def test_market_slice_of_stored_estimates_prunes_partitions(
    spark, sample_dir, plan_of, tmp_path
):
    stored_df = write_dataset(
        QUERIES["zip_potential"](spark, sample_dir), tmp_path / "estimates", "year"
    )
    plan = plan_of(market.market_slice(stored_df, year=2005, state="KQ"))
    assert (
        re.search(r"PartitionFilters: \[[^\]]*= 2005", plan)
        and "EqualTo(state,KQ)" in plan
    )


@pytest.fixture
def explained_checkpoints(spark, monkeypatch):
    """Make ``plan_of`` include the plans of a query's intermediate checkpoints."""
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "nearest_zip",
        "zip_bounds_ghi",
        "catchment_market",
        "survey_extents",
        "misfiled_market",
    ],
)
def test_spatial_joins_avoid_cross_joins_and_single_partition_shuffles(
    plan_of, explained_checkpoints, name
):
    plans = plan_of(name)
    assert plans.count("Physical Plan") > 1
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plans)


def test_outlines_are_parsed_once_with_broadcasts_disabled(
    plan_of, explained_checkpoints, without_broadcasts
):
    assert plan_of("plane_potential").count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name",
    [
        "building_potential",
        "resurvey_matches",
        "repaired_zip_potential",
        "zip_panel_capacity",
    ],
)
def test_outlines_are_shuffled_only_for_tie_breaking(
    spark, tmp_path, plan_of, explained_checkpoints, name
):
    planes = [
        plane(1),
        plane(1),
        plane(2),
        plane(2, the_geom_4326="POINT (1 1)", delivered_at=utc_timestamp(2007)),
    ]
    untied_plan = plan_of(
        QUERIES[name](spark, write_tables(tmp_path / "a", rooftop_planes=planes))
    )
    planes.append(plane(1, the_geom_4326=None))
    tied_plan = plan_of(
        QUERIES[name](spark, write_tables(tmp_path / "b", rooftop_planes=planes))
    )
    wkt_agg_pattern = r"partial_max\(struct\(.*the_geom_4326, the_geom_4326"
    assert not re.search(wkt_agg_pattern, untied_plan) and re.search(
        rf"{wkt_agg_pattern}(?s:.*)LeftSemi", tied_plan
    )


def test_samples_before_first_shuffle_and_parses_wkt_after_it(
    plan_of, explained_checkpoints
):
    lines = plan_of("sampled_market_size").splitlines()
    [scan_index] = (
        i
        for i, line in enumerate(lines)
        if "FileScan" in line and "the_geom_4326" in line
    )
    [parse_index] = (i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    [shuffle_index] = (
        i for i in range(parse_index, scan_index) if re.search(r"\bExchange", lines[i])
    )
    assert any(
        re.search("ticket.* > CASE", line) for line in lines[shuffle_index:scan_index]
    )
