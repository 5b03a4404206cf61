import pytest

from rooftop_analytics.queries import estimates
from tests.builders import header, utc_timestamp, plane, write_tables


def test_repaired_planes_aggregate_into_single_estimate(spark, tmp_path):
    planes = [
        plane(1),
        plane(1),
        plane(2, flatarea_m2=999.0),
        plane(2, delivered_at=utc_timestamp(2007)),
        plane(3, zip=None),
        plane(4, zip="2108"),
        plane(5, city="ALDER ", state="qa"),
        plane(6, year=5),
        plane(7, year=None, flatarea_m2=-1.0),
        # The polygon area is 95 square metres, or 1,023 square feet.
        plane(8, flatarea_m2=95 / 0.3048**2, slopearea_m2=105 / 0.3048**2),
    ]
    data_dir = write_tables(
        tmp_path,
        rooftop_planes=planes,
        zip_points=[("80202", 39.75, -105.0), ("02108", 42.36, -71.06)],
        sites=[(1, 39.7, -105.0)],
        ghi_matrix=[(1, 2005, [1000, None, 32767, 4000])],
        irradiance_files=[header(2005)],
    )
    [actual] = estimates.repaired_zip_potential(spark, data_dir).collect()
    expected_area = pytest.approx(6 * 90 + 50 + 200)
    assert tuple(actual) == (
        2005,
        "80202",
        "Alder",
        "QA",
        "9xj6",
        expected_area,
        1,
        10_000,
        pytest.approx(0.0079),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_repairs_reduce_null_estimates(spark, request, tables):
    raw_null_count, repaired_null_count = (
        query(spark, request.getfixturevalue(tables))
        .filter("solar_power IS NULL")
        .count()
        for query in (estimates.zip_potential, estimates.repaired_zip_potential)
    )
    assert repaired_null_count < raw_null_count
