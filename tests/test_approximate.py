"""Compare sketch- and sample-based estimates with exact results."""

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql.types import LongType

from rooftop_analytics import schemas
from rooftop_analytics.operators import approximate
from rooftop_analytics.queries import markets, plain_sql, roofs
from tests.builders import frame, plane, read_rows
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_building_counts(spark, data_dir):
    groups = defaultdict(list)
    for p in read_rows(data_dir, "rooftop_planes"):
        year, state = p["year"], p["state"]
        for key in [
            ("year_state", year, state),
            ("year", year, None),
            ("state", None, state),
            ("all", None, None),
        ]:
            if p["bldg_fid"] is not None:
                groups[key].append((p["folder"], p["bldg_fid"]))
    actual = {
        row[:3]: row for row in roofs.approx_building_counts(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, buildings in groups.items():
        assert actual[key].n_planes == len(buildings)
        assert actual[key].n_buildings == pytest.approx(
            len(set(buildings)), rel=0.03, abs=1
        )


def test_plane_size_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for p in read_rows(data_dir, "rooftop_planes"):
        areas = p["flatarea_m2"], p["slopearea_m2"]
        if None not in areas and math.isfinite(sum(areas)):
            groups["state", p["state"]].append(sum(areas))
            groups["nation", None].append(sum(areas))
    rows = roofs.approx_plane_size_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(groups)
    for row in rows:
        sizes = sorted(groups[row.scope, row.state])
        lowest_rank = bisect.bisect_left(sizes, row.dev_area) + 1
        highest_rank = bisect.bisect(sizes, row.dev_area)
        rank_tolerance = 0.002 * len(sizes) + 1
        assert row.n_planes == len(sizes) and lowest_rank <= highest_rank
        assert (
            lowest_rank - rank_tolerance
            <= row.pct / 100 * len(sizes)
            <= highest_rank + rank_tolerance
        )


def test_sampled_market_size(spark, data_dir):
    reference_sql = plain_sql.build_statement("state_energy_by_outline")
    expected_by_state = {
        row["state"]: row for row in run_sql(reference_sql, data_dir).to_pylist()
    }
    actual = {
        row.state: row for row in markets.sampled_market_size(spark, data_dir).collect()
    }
    assert actual.keys() == expected_by_state.keys()
    for state, expected in expected_by_state.items():
        assert (actual[state].n_planes, actual[state].dev_area) == (
            expected["n"],
            pytest.approx(expected["area"]),
        )
        if expected["n"] <= 2000:
            assert (actual[state].n_sampled, actual[state].solar_power) == (
                expected["n"],
                pytest.approx(expected["power"]),
            )
        else:
            assert 1500 <= actual[state].n_sampled <= 2000
            assert (
                abs(actual[state].solar_power - expected["power"])
                < 0.00005 * expected["area"]
            )


def test_sampling_gives_duplicates_full_weight_and_is_deterministic(spark):
    no_irradiance_plane = plane(0, the_geom_4326="POINT (10 10)")
    rows = [plane(gid) for gid in range(1, 2001)] + [no_irradiance_plane] * 1000
    empty_zip_points = frame(spark, schemas.ZIP_POINTS_SCHEMA, [])
    annual_irradiance = frame(
        spark, schemas.ANNUAL_IRRADIANCE_SCHEMA, [(39.75, -105.0, 1e9, 2005)]
    )
    schema = schemas.add_fields(schemas.ROOFTOP_PLANES_SCHEMA, number=LongType())
    numbered_rows = [row | {"number": number} for number, row in enumerate(rows)]
    first_run, second_run = (
        approximate.sampled_market_size(
            planes,
            empty_zip_points,
            annual_irradiance,
            per_state=400,
            row_key=["number"],
        )
        for planes in (
            frame(spark, schema, numbered_rows, n_partitions) for n_partitions in (2, 5)
        )
    )
    assert first_run.first().solar_power == pytest.approx(2000 * 90, rel=0.05)
    assert_same_rows(first_run, second_run)
