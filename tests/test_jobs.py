"""Test batch job outputs, reports, idempotency and recovery after interruption."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rooftop_analytics import schemas
from rooftop_analytics.plans import ingest, quarantine, refresh
from rooftop_analytics.plans.roof_store import (
    GIDS_PER_BUCKET,
    IncrementalZipEstimates,
    PlaneStore,
)
from rooftop_analytics.queries import jobs, plain_sql, sunshine
from rooftop_analytics.queries.inputs import QueryInputs
from tests.builders import frame, header, utc_timestamp, plane, reading, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.stops import stopped_at_commit


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir) -> QueryInputs:
    return QueryInputs(spark, awkward_dir)


def list_parquet_files(directory) -> set:
    return set(directory.rglob("*.parquet"))


def test_ingest_stops_at_and_reports_first_invalid_year(
    spark, inputs, tmp_path, caplog
):
    source = ingest.TableIrradianceSource(*inputs.sun())
    report = ingest.ingest_years(
        source, 2006, 2014, tmp_path, fields=["site_id", "elevation_m"]
    )
    assert (report.years, report.failure) == (
        [2006, 2007],
        ingest.YearValidation(2008, 40, 38, True),
    )
    assert "40 sites and 38 matrix columns" in caplog.text
    assert report.stored.columns == ["site_id", "elevation_m", "ghi", "year"]
    assert sorted(path.name for path in tmp_path.glob("year=*")) == [
        "year=2006",
        "year=2007",
    ]
    assert ingest.ingest_years(
        source, 2009, 2014, tmp_path
    ).failure == ingest.YearValidation(2009, 40, 40, False)
    with pytest.raises(FileExistsError):
        ingest.ingest_years(source, 2005, 2006, tmp_path)


def test_multiple_headers_per_year_do_not_duplicate_rows(spark, tmp_path):
    files = [
        ("a.h5", 2005, 2.0, 365),
        ("b.h5", 2005, 4.0, 365),
        ("c.h5", 2005, float("nan"), 365),
    ]
    data_dir = write_tables(
        tmp_path, sites=[(1,)], ghi_matrix=[(1, 2005, [8])], irradiance_files=files
    )
    assert [row.ghi for row in sunshine.site_annual_ghi(spark, data_dir).collect()] == [
        2.0
    ]


def test_queries_handle_extreme_year_values(spark, tmp_path):
    years = [-1, 2005, 2015, 10_000, 2**31 - 1]
    matrix_rows = [(1, year, [2] * 31) for year in years]
    files = [header(year, n_steps=31) for year in years]
    data_dir = write_tables(
        tmp_path, sites=[(1,)], ghi_matrix=matrix_rows, irradiance_files=files
    )
    for query in sunshine.site_annual_ghi, jobs.parquet_year_sink:
        assert {
            row.year: row.ghi for row in query(spark, data_dir).collect()
        } == dict.fromkeys(years, 62)
    assert [
        row.n_wrong_length
        for row in sunshine.site_count_check(spark, data_dir).collect()
    ] == [0] * 5
    assert [
        row.n_years for row in sunshine.typical_weather_year(spark, data_dir).collect()
    ] == [5]
    assert sunshine.dark_spells(spark, data_dir).count() == 4


def run_refresh(
    inputs: QueryInputs, root, first_year: int, last_year: int, planes=None
) -> refresh.RefreshReport:
    source = ingest.TableIrradianceSource(*inputs.sun())
    planes = inputs.planes if planes is None else planes
    return refresh.refresh_years(
        source,
        planes,
        inputs.zip_points,
        first_year,
        last_year,
        root / "sun",
        root / "estimates",
        years_per_step=1,
    )


@pytest.mark.parametrize(
    ("stop_at", "whole", "left"),
    [(2, [], [2005, 2006, 2007]), (5, [2005], [2006, 2007])],
)
def test_interrupted_refresh_resumes_from_first_incomplete_year(
    spark, inputs, tmp_path, stop_at, whole, left
):
    with stopped_at_commit(stop_at):
        run_refresh(inputs, tmp_path, 2005, 2014)
    stored_df = refresh.read_estimates(spark, tmp_path / "estimates")
    assert [row.year for row in stored_df.select("year").distinct().collect()] == whole

    report = run_refresh(inputs, tmp_path, 2005, 2014)
    assert (report.years_computed, report.years_not_ingested) == (
        left,
        list(range(2008, 2015)),
    )
    assert (
        report.n_planes_outside_range
        == inputs.planes.filter("year IS NULL OR year IN (-1, 5, 2015)").count()
    )
    expected = run_sql(plain_sql.build_statement("refresh_years"), inputs.data_dir)
    assert_same_rows(refresh.read_estimates(spark, tmp_path / "estimates"), expected)


def test_refresh_overwrites_only_requested_year_partitions(spark, inputs, tmp_path):
    run_refresh(inputs, tmp_path, 2005, 2007)
    files_before = list_parquet_files(tmp_path / "estimates" / "year=2007")
    run_refresh(
        inputs,
        tmp_path,
        2005,
        2006,
        frame(spark, schemas.ROOFTOP_PLANES_SCHEMA, [plane(1), plane(2, year=2007)]),
    )
    assert list_parquet_files(tmp_path / "estimates" / "year=2007") == files_before
    assert (
        refresh.read_estimates(spark, tmp_path / "estimates")
        .filter("year < 2007")
        .count()
        == 1
    )


def test_year_failing_revalidation_is_reported_as_stale(spark, inputs, tmp_path):
    assert run_refresh(inputs, tmp_path, 2005, 2006).stale_years == []
    partial_source = ingest.TableIrradianceSource(
        inputs.matrix.filter("year != 2006 OR site_id > 0"), inputs.sites, inputs.files
    )
    output_dirs = tmp_path / "sun", tmp_path / "estimates"
    report = refresh.refresh_years(
        partial_source, inputs.planes, inputs.zip_points, 2005, 2007, *output_dirs
    )
    assert (report.years_not_ingested, report.stale_years) == ([2006, 2007], [2006])


def test_upserts_are_order_independent_idempotent_and_recoverable(
    spark, inputs, tmp_path
):
    store = PlaneStore(spark, tmp_path)
    batches = [
        inputs.planes.filter(pmod(F.hash("*"), lit(3)) == batch_id)
        for batch_id in range(3)
    ]
    store.merge(batches[2])
    with stopped_at_commit(1):
        store.merge(batches[0])
    for batch_id in (0, 1, 2):
        store.merge(batches[batch_id])
    assert_same_rows(
        store.read(),
        run_sql(plain_sql.build_statement("rooftop_upsert"), inputs.data_dir),
    )

    partitions_before = set(store.table.folders())
    store.merge(
        frame(spark, schemas.ROOFTOP_PLANES_SCHEMA, [plane(GIDS_PER_BUCKET + 1)])
    )
    assert len(partitions_before - set(store.table.folders())) == 1


@pytest.mark.parametrize("stop_at", [None, 1, 2])
def test_incremental_estimates_handle_grouping_key_changes(spark, tmp_path, stop_at):
    rows = [
        plane(1),
        plane(2, year=2006),
        plane(1, zip=None, delivered_at=utc_timestamp(2011)),
        plane(2, year=2006, delivered_at=utc_timestamp(2012)),
        plane(1, city="Birch", flatarea_m2=950.0, delivered_at=utc_timestamp(2015)),
    ]
    planes_df = frame(spark, schemas.ROOFTOP_PLANES_SCHEMA, rows)
    zip_points_df = frame(spark, schemas.ZIP_POINTS_SCHEMA, [("80202", 39.75, -105.0)])
    annual_ghi_df = frame(
        spark, schemas.ANNUAL_IRRADIANCE_SCHEMA, [(39.75, -105.0, 2e6, 2005)]
    )
    job = IncrementalZipEstimates(tmp_path, zip_points_df, annual_ghi_df)
    job.update(planes_df, before=utc_timestamp(2011))
    [unaffected_partition] = (
        path for path in job.estimates.folders() if path.endswith("2006")
    )
    if stop_at:
        with stopped_at_commit(stop_at):
            job.update(planes_df, before=utc_timestamp(2015))
    else:
        job.update(planes_df, before=utc_timestamp(2015))

    job = IncrementalZipEstimates(tmp_path, zip_points_df, annual_ghi_df)
    job.update(planes_df)
    actual = job.read().select("year", "city", "n_planes", "solar_power").collect()
    assert sorted(map(tuple, actual)) == [
        (2005, "Birch", 1, 2.0),
        (2006, "Alder", 1, None),
    ]
    partitions = job.estimates.folders()
    job.update(planes_df)
    assert unaffected_partition in partitions and job.estimates.folders() == partitions


def test_validation_splits_input_into_accepted_and_quarantined(inputs, tmp_path):
    result = quarantine.validate_planes(inputs.planes, inputs.zip_points, tmp_path)
    assert_same_rows(
        result.accepted.union(result.quarantined.drop("reasons")), inputs.planes
    )
    counts = result.counts_per_folder.selectExpr(
        "sum(n_accepted)", "sum(n_quarantined)"
    ).first()
    assert tuple(counts) == (result.accepted.count(), result.quarantined.count())
    assert (tmp_path / "accepted" / "year=2005").is_dir()


def test_merge_feed_is_idempotent(inputs, tmp_path):
    merged_df = quarantine.merge_feed(
        inputs.readings, *inputs.sun(), tmp_path / "a"
    ).matrix
    remerged_df = quarantine.merge_feed(
        inputs.readings, merged_df, inputs.sites, inputs.files, tmp_path / "b"
    ).matrix
    assert_same_rows(remerged_df.drop("change"), merged_df.drop("change"))


def test_quarantined_readings_include_rejection_reason(spark, inputs, tmp_path):
    rows = [
        reading(1, 0, None),
        reading(2, 1, 5),
        reading(1, 2, 5, 2011),
        reading(1, 365, 5),
        reading(1, 4, 32768),
    ]
    rejected_df = quarantine.merge_feed(
        frame(spark, schemas.READINGS_SCHEMA, rows), *inputs.sun(), tmp_path
    ).quarantined
    expected = {
        1: "unknown_site",
        2: "unknown_year",
        365: "step_out_of_range",
        4: "value_out_of_range",
    }
    assert {row.step: row.reason for row in rejected_df.collect()} == expected


def test_gap_fill_writes_repaired_series(spark, tmp_path):
    matrix_rows = [
        (1, 2005, [None, 20, -999, 32767, 80, 10, None]),
        (2, 2005, [-1, None]),
    ]
    data_dir = write_tables(
        tmp_path / "in", ghi_matrix=matrix_rows, irradiance_files=[header(2005, 2.0)]
    )
    sunshine.irradiance_gap_fill(spark, data_dir, tmp_path / "out")
    actual = {
        row.site_id: row.ghi_daily
        for row in spark.read.parquet(f"{tmp_path}/out/year=2005").collect()
    }
    assert actual == {1: [10, 10, 20, 30, 40, 5, 5], 2: [None, None]}
