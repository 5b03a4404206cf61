import math
from collections import Counter, defaultdict

import pytest

from rooftop_analytics import schemas
from rooftop_analytics.operators.territories import assign_balanced_territories
from rooftop_analytics.queries import markets
from tests.builders import frame, great_circle_km

MARKET_SCHEMA = "zip string, survey_area string, tot_developable_area double, avg_ghi double, solar_power double"


def assign_grid_territories(
    spark, per_city: int, **cities: tuple
) -> dict[str, dict[tuple, int]]:
    """Return each grid cell's territory by city, given an (areas by cell, longitude, GHI) tuple per city."""
    market_rows, point_rows = [], []
    for city, (areas, longitude, ghi) in cities.items():
        market_rows += [
            (f"{city} {x} {y}", city, area, ghi, ghi and area)
            for (x, y), area in areas.items()
        ]
        point_rows += [
            (f"{city} {x} {y}", y / 100, (longitude + x / 100 + 180) % 360 - 180)
            for x, y in areas
        ]
    territories_df = assign_balanced_territories(
        frame(spark, MARKET_SCHEMA, market_rows),
        frame(spark, schemas.ZIP_POINTS_SCHEMA, point_rows),
        per_city,
    )
    assignments = defaultdict(dict)
    for row in territories_df.collect():
        assignments[row.survey_area][
            tuple(map(int, row.zip.split()[1:]))
        ] = row.territory
    return assignments


def make_uniform_grid(size: int) -> dict[tuple, float]:
    return {(x, y): 1.0 for x in range(size) for y in range(size)}


@pytest.fixture(scope="module")
def divided(spark) -> dict[int, dict]:
    """Return territory assignments for the test cities, keyed by territory count and then city name."""
    uniform_city = (make_uniform_grid(12), 0, 1e9)
    skewed_city = (make_uniform_grid(7) | {(0, 0): 500.0}, 0, 1e9)
    horseshoe_grid = {
        (x, y): 1.0 for x in range(20) for y in range(7) if x == 0 or y in (0, 6)
    }
    return {
        3: assign_grid_territories(
            spark,
            3,
            plain=uniform_city,
            horseshoe=(horseshoe_grid | {(x, 3): 0.1 for x in range(1, 20)}, 0, 1e9),
        ),
        4: assign_grid_territories(
            spark,
            4,
            plain=uniform_city,
            date_line=(make_uniform_grid(12), 179.95, None),
            large=(make_uniform_grid(72), 0, 1e9),
            huge=skewed_city,
        ),
        6: assign_grid_territories(
            spark,
            6,
            plain=uniform_city,
            small=({(0, 0): 1.0, (1, 0): 9.0, (5, 5): 2.0}, 0, 1e9),
        ),
    }


def is_connected(cells: set) -> bool:
    visited, frontier = set(), {min(cells)}
    while frontier:
        visited |= frontier
        frontier = {
            (x + dx, y + dy)
            for x, y in frontier
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
        } & cells - visited
    return visited == cells


def assert_connected(zips: list[tuple[complex, int]]) -> None:
    """Assert that each territory is connected in the Gabriel graph of all ZIP points."""
    for territory in {territory for _, territory in zips}:
        start, *unvisited = (
            point for point, zip_territory in zips if zip_territory == territory
        )
        visited = [start]
        for a in visited:
            neighbors = [
                b
                for b in unvisited
                if all(abs(2 * point - a - b) > abs(a - b) - 1e-9 for point, _ in zips)
            ]
            visited += neighbors
            unvisited = [b for b in unvisited if b not in neighbors]
        assert not unvisited


@pytest.mark.parametrize(
    ("per_city", "town"), [(4, "plain"), (4, "date_line"), (3, "plain"), (6, "plain")]
)
def test_uniform_city_splits_into_equal_compact_connected_territories(
    divided, per_city, town
):
    assignments = divided[per_city][town]
    assert Counter(assignments.values()) == dict.fromkeys(
        range(1, per_city + 1), 144 / per_city
    )
    for territory in set(assignments.values()):
        cells = {cell for cell in assignments if assignments[cell] == territory}
        assert is_connected(cells)
        assert max(math.dist(a, b) for a in cells for b in cells) < 1.9 * math.sqrt(
            len(cells)
        )


def test_oversized_zip_leaves_other_territories_balanced(divided):
    assert sorted(Counter(divided[4]["huge"].values()).values()) == [1, 16, 16, 16]


def test_territories_are_connected_in_concave_city(divided):
    assert_connected(
        [
            (complex(*cell), territory)
            for cell, territory in divided[3]["horseshoe"].items()
        ]
    )


def test_territories_are_connected_in_city_with_separate_clusters(spark):
    # The only path between the two ZIP clusters passes through the oversized ZIP next to the gap.
    areas = {(x + offset, 0): 1.0 for offset in (0, 200) for x in range(30)} | {
        (29, 0): 100.0
    }
    assignments = assign_grid_territories(spark, 2, road=(areas, 0, 1e9))["road"]
    assert len(assignments) == 60 and set(assignments.values()) == {1, 2}
    assert_connected(
        [(complex(*cell), territory) for cell, territory in assignments.items()]
    )


def test_small_city_gets_one_territory_per_zip(divided):
    assert sorted(divided[6]["small"].values()) == [1, 2, 3]


def test_city_too_large_for_one_task_is_split_evenly(divided):
    assert Counter(divided[4]["large"].values()) == dict.fromkeys([1, 2, 3, 4], 36 * 36)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_territories_are_complete_connected_balanced_and_compact(
    spark, data_root, scale
):
    rows = markets.balanced_territories(spark, data_root / scale).collect()
    reason_expr = "CASE WHEN geohash IS NULL THEN 'no_point' WHEN (tot_developable_area > 0) IS NOT TRUE THEN 'no_area' END"
    expected_df = markets.latest_survey_market(spark, data_root / scale).selectExpr(
        "zip", reason_expr
    )
    assert Counter((row.zip, row.reason) for row in rows) == Counter(
        map(tuple, expected_df.collect())
    )
    assert all((row.territory is None) == bool(row.reason) for row in rows)
    zips_by_city = defaultdict(list)
    for row in filter(lambda row: row.territory, rows):
        zips_by_city[row.survey_area].append(row)
    for zips in zips_by_city.values():
        longitude_scale = math.cos(
            math.radians(sum(z.latitude for z in zips) / len(zips))
        )
        assert_connected(
            [
                (complex(z.longitude % 360 * longitude_scale, z.latitude), z.territory)
                for z in zips
            ]
        )
        max_zip_share = max(z.tot_developable_area for z in zips) / sum(
            z.tot_developable_area for z in zips
        )
        shares = {z.territory: z.territory_share for z in zips}
        assert all(
            abs(share / sum(shares.values()) - 1 / len(shares)) <= max_zip_share
            for share in shares.values()
        )
        # A territory may exceed twice another's share only because ZIPs are indivisible: each of the three
        # splits can be off by up to half of the largest ZIP's share.
        min_share = min(shares.values())
        max_share = max(shares.values())
        assert (
            max_share <= 2 * min_share
            or (max_share - min_share) / sum(shares.values()) <= 3 * max_zip_share / 2
        )
        pairs = [
            (a.territory == b.territory, great_circle_km(*a[3:5], *b[3:5]))
            for a in zips
            for b in zips
        ]
        intra_territory_km = [km for same_territory, km in pairs if same_territory]
        assert sum(intra_territory_km) / len(intra_territory_km) < 0.75 * sum(
            km for _, km in pairs
        ) / len(pairs)


def test_territory_shares_sum_to_one_per_city_on_edge_case_data(spark, awkward_dir):
    shares_df = markets.balanced_territories(spark, awkward_dir).dropDuplicates(
        ["survey_area", "territory"]
    )
    totals = [
        total
        for _, total in shares_df.groupBy("survey_area")
        .sum("territory_share")
        .dropna()
        .collect()
    ]
    assert totals and totals == pytest.approx([1] * len(totals))
