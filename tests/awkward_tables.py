"""Small input tables covering edge cases. All data is synthetic, including the corrupted text."""

import calendar
import random
from math import inf, nan

from tests.builders import header, utc_timestamp, plane, reading, rectangle_ring

TOWNS = {
    "velmarrow_kq": ("Velmarrow", "KQ", 39.75, -105.0),
    "date line_qb": ("Date Line", "QB", 51.8, 179.99),
    "nullisle_qc": ("Île Zéro", "QC", 0.0, 0.0),
    "pole[n]_qd": ("Pole 𝔑orth", "QD", 89.9, 10.0),
    "sunless_kq": ("Sunless", "KQ", -33.0, 151.0),
}

EDGE_CASE_OUTLINES = [
    None,
    "",
    "n/a",
    "POLYGON EMPTY",
    "GEOMETRYCOLLECTION (POINT (1 2))",
    "POLYGON ((-105 39.75, -104.9 39.75, -104.9 39.8",
    "POLYGON ((-105 39.75, -104.9 39.75, -104.9 39.8, -105 39.8))",
    "POLYGON ((-105 39.75, -104.9 39.75, -105 39.75))",
    "POLYGON ((-105 39.75, -104.9 39.75, -104.95 39.75, -105 39.75))",
    "POLYGON ((39.75 -105, 39.76 -105, 39.76 -104.9, 39.75 -105))",
    "POLYGON Z ((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
    "POLYGON ((0 0, 1e999 0, 1 1, 0 0))",
    "\tpolygon( (-1.05e2  +39.75 ,\n-104.999 39.75,-104.999 39.751 , -105. 39.750) ) ",
    "MULTIPOLYGON (((-181 10, -170 10, -170 11, -181 10)))",
    "POINT (180 51.8)",
    "POINT (-180 51.8)",
    "point(0 0)",
    "MULTIPOINT (-105 39.7, -104.9 39.8, -104.9 39.9)",
    "MULTIPOINT ((-105 39.7), (-104.9 39.8))",
    "LINESTRING (-105 39.7)",
    "LINESTRING (-105 39.7, -105 39.7)",
    "MULTILINESTRING ((-105 39.7, -104.9 39.7), (-105 39.8, -105 39.83))",
]


def build() -> dict[str, list]:
    rng = random.Random(7)
    zip_points = _zip_points(rng)
    sites = _sites(rng)
    return {
        "rooftop_planes": _make_planes(rng),
        "sites": sites,
        "ghi_matrix": _make_matrix(rng, [site[0] for site in sites]),
        "readings": _make_readings(rng, [site[0] for site in sites]),
        "irradiance_files": [
            header(2005, 1.0),
            header(2006, 2.0),
            header(2007, 0.5),
            header(2008, 3.0, 366),
            header(2009, 0.0),
            header(2010, -1.0),
            header(2012, nan, 366),
            header(2013, 1.5),
            header(2014, 2.5),
            header(2015, 2.0),
        ],
        "zip_points": zip_points,
        "zip_directory": _make_zip_directory(rng, zip_points),
        "zip_boundaries": _make_zip_boundaries(),
    }


def _random_point_near(
    rng: random.Random, latitude: float, longitude: float, degrees: float
) -> tuple[float, float]:
    delta_lat = rng.uniform(-degrees, degrees)
    delta_lon = rng.uniform(-degrees, degrees)
    return round(min(latitude + delta_lat, 89.99), 5), round(
        (longitude + delta_lon + 180) % 360 - 180, 5
    )


def _zip_points(rng: random.Random) -> list[tuple]:
    rows = [
        (f"{town_index}{n:04d}", *_random_point_near(rng, latitude, longitude, 0.3))
        for town_index, (_, _, latitude, longitude) in enumerate(TOWNS.values())
        for n in range(1, 9)
    ]
    duplicate_points = [("00009", *rows[0][1:]), ("00010", *rows[0][1:])]
    return (
        rows
        + duplicate_points
        + [
            ("00011", None, 1.0),
            ("00012", nan, nan),
            ("00013", 95.0, 0.0),
            ("K1A", 39.7, -105.1),
        ]
    )


def _make_zip_directory(rng: random.Random, zip_points: list[tuple]) -> list[tuple]:
    rows = []
    for zip_code, latitude, longitude in zip_points[3:42]:
        census = [
            rng.choice([None, 0, -5, *[rng.randint(10, 9000)] * 5]) for _ in range(3)
        ]
        west, east = ((longitude + offset + 180) % 360 - 180 for offset in (-0.2, 0.2))
        bbox = (latitude - 0.2, latitude + 0.2, west, east)
        rows.append(
            (
                zip_code,
                *_random_point_near(rng, latitude, longitude, 0.1),
                "QA",
                *census,
                rng.choice([nan, 4.5]),
                *bbox,
            )
        )
    bboxes = {
        "00011": (-90.0, 90.0, -180.0, 180.0),
        "00012": (-inf, inf, 100.0, -100.0),
        "77701": (0.0, 0.0, 0.0, 0.0),
        "77702": (10.0, -10.0, -10.0, 10.0),
        "77703": (-10.0, nan, -10.0, 10.0),
        "77704": (None, 10.0, -10.0, 10.0),
        "77705": (51.0, 52.0, 180.0, -180.0),
    }
    return rows + [
        (zip_code, 39.7, -105.0, None, None, None, None, None, *bbox)
        for zip_code, bbox in bboxes.items()
    ]


def _make_zip_boundaries() -> list[tuple]:
    """Build overlapping polygons with holes and disjoint parts around each town, plus invalid geometries."""
    rows = [(f"9{i:04d}", wkt) for i, wkt in enumerate(EDGE_CASE_OUTLINES)]
    for town_index, (_, _, y, x) in enumerate(TOWNS.values()):
        west = rectangle_ring(x - 0.07, y - 0.07, 0.08, 0.14)
        hole = rectangle_ring(x - 0.05, y - 0.03, 0.04, 0.06)
        east = rectangle_ring(x - 0.005, y - 0.04, 0.05, 0.1)
        island = rectangle_ring(x - 0.04, y - 0.02, 0.02, 0.04)
        rows += [
            (f"{town_index}0002", f"POLYGON ({west}, {hole})"),
            (f"{town_index}0001", f"MULTIPOLYGON (({east}), ({island}))"),
        ]
    return rows + [("99998", f"POLYGON ({rectangle_ring(30, -110, 20, 10)})")]


def _sites(rng: random.Random) -> list[tuple]:
    points = [
        _random_point_near(rng, lat, lon, 0.15)
        for _, _, lat, lon in list(TOWNS.values())[:4]
        for _ in range(7)
    ]
    points += [
        points[0],
        points[0],
        (0.0, 0.0),
        (90.0, 180.0),
        (-90.0, -180.0),
        (51.8, 180.0),
        (51.8, -180.0),
    ]
    points += [(None, 1.0), (nan, 1.0), (1.0, inf), (-999.0, 0.0), (1.0, 248.2)]
    return [
        (3 * n - 5, *point, rng.choice([None, nan, 5.0, 1600.0]))
        for n, point in enumerate(points)
    ]


def _make_matrix(rng: random.Random, site_ids: list[int]) -> list[tuple]:
    rows = []
    for year in (2005, 2006, 2007, 2008, 2009, 2010, 2011, 2012, 2013, 2014):
        year_site_ids = (
            site_ids[:-1] + [9000]
            if year == 2006
            else site_ids[2:] if year == 2008 else site_ids
        )
        for site_id in year_site_ids:
            length = rng.choice([0, 1, 40, 370, *[365 + calendar.isleap(year)] * 12])
            samples = [700] * rng.randint(0, 3)
            while len(samples) < length:
                value = rng.choice(
                    [None, -999, 32767, 0, 600, 5000, *[rng.randint(1000, 4999)] * 12]
                )
                samples += [value] * rng.choice([1, 1, 1, 2, 5])
            samples = (
                samples[: max(length - 2, 0)] + [rng.choice([650, 650, None])] * 2
            )[:length]
            rows.append(
                (
                    site_id,
                    year,
                    rng.choice([[None] * length, [300] * length, *[samples] * 14]),
                )
            )
    return rows


def _make_readings(rng: random.Random, site_ids: list[int]) -> list[dict]:
    rows = [
        reading(
            rng.choice([*site_ids[:9], site_ids[-1], 9_000_000_001]),
            rng.choice([-1, 364, 365, 400, *range(12)]),
            rng.choice(
                [
                    None,
                    -999,
                    32767,
                    32768,
                    -32769,
                    2**40,
                    0,
                    20000,
                    *[rng.randint(1, 9000)] * 8,
                ]
            ),
            rng.choice([2005, 2008, 2009, 2011, 2015, 2015, 2015, 2015]),
            rng.choice([1, 1, 1, 2, 3, 3.000001, 21, 900]),
        )
        for _ in range(700)
    ]
    extremes = [reading(1, step, 2**63 - 1) for step in (20, 21)] + [
        reading(4, 20, -(2**63))
    ]
    return rows + rows[:40] + extremes


def _make_planes(rng: random.Random) -> list[dict]:
    rows = []
    for town_index, (area, (city, state, latitude, longitude)) in enumerate(
        TOWNS.items()
    ):
        buildings = [
            _random_point_near(rng, latitude, longitude, 0.06) for _ in range(14)
        ]
        for year in (2005, 2007, 2013)[: 1 + town_index % 3]:
            for building_id, (y, x) in enumerate(buildings):
                y += rng.choice([0, 0, 1e-5, 5e-5])
                for plane_index in range(rng.choice([1, 2, 3, 9])):
                    ring = rectangle_ring(x + plane_index * 1e-4, y)
                    hole = rectangle_ring(
                        x + plane_index * 1e-4 + 2e-5, y + 2e-5, 1e-5, 3e-5
                    )
                    geometries = [
                        f"POLYGON ({ring})",
                        f"POLYGON ({ring}, {hole})",
                        f"MULTIPOLYGON (({ring}))",
                    ]
                    address = {
                        "zip": f"{town_index}{1 + building_id % 8:04d}",
                        "city": city,
                        "state": state,
                    }
                    rows.append(
                        plane(
                            len(rows) * 9973 - 2000,
                            bldg_fid=building_id,
                            year=year,
                            **address,
                        )
                        | {
                            "flatarea_m2": rng.randint(40, 900) / 4,
                            "slopearea_m2": rng.randint(40, 1900) / 4,
                            "the_geom_4326": rng.choice(geometries),
                            "folder": f"{area}_{year % 100:02d}",
                            "delivered_at": utc_timestamp(
                                rng.choice([2006, 2011, 2015]), hours=rng.randint(-3, 3)
                            ),
                        }
                    )
    edge_case_values = {
        "year": [None, 5, 2006, 2015, -1],
        "zip": [
            None,
            "",
            "1",
            "11",
            "00012",
            "00013",
            "00001 ",
            "00001-1234",
            "99999",
            "K1A",
            "١",
            "1\n",
        ],
        "city": [None, "", "  ", "VELMARROW", "Velmarrow ", "Île Zéro", "￮"],
        "state": [None, "", "kq"],
        "bldg_fid": [None],
        "footprint_m2": [None, 5000.0, nan],
        "flatarea_m2": [None, 0.0, -1.0, -5000.0, nan, inf],
        "slopearea_m2": [None, None, 0.0, -0.0],
        "the_geom_4326": EDGE_CASE_OUTLINES,
        "folder": [
            "_05",
            "",
            "é/:%20{*}_05",
            "velmarrow_kq_04",
            "velmarrow_kq05",
            "date line_qb_05",
            "sunless_kq_07",
        ],
    }
    for column, values in edge_case_values.items():
        for value in values:
            rows.append(rng.choice(rows[:300]) | {column: value})
            rows.append(
                rng.choice(rows[:300])
                | {column: value, "delivered_at": utc_timestamp(2016, microseconds=1)}
            )
            rows.append(
                rng.choice(rows[:300]) | {column: value, "gid": 2**62 + len(rows)}
            )
    return rows + rows[::17]
