"""Tests for estimates, reports and restatements that read the stored output of upstream jobs."""

import pytest

from rooftop_analytics import schemas
from rooftop_analytics.operators import irradiance, potential
from rooftop_analytics.plans import quarantine
from rooftop_analytics.plans.restatement import RestatedEstimates
from rooftop_analytics.queries import estimates, jobs, markets, plain_sql
from rooftop_analytics.queries.inputs import QueryInputs
from rooftop_analytics.sinks.parquet import write_dataset
from tests.comparison import assert_same_rows, run_sql
from tests.stops import stopped_at_commit


def test_estimates_from_stored_totals_do_not_require_ghi_matrix(
    spark, awkward_dir, tmp_path
):
    jobs.parquet_year_sink(spark, awkward_dir, tmp_path / "sun")
    for table in "rooftop_planes", "zip_points":
        (tmp_path / f"{table}.parquet").symlink_to(f"{awkward_dir}/{table}.parquet")
    for query in (
        estimates.zip_potential,
        estimates.zip_cell_potential,
        estimates.plane_potential,
    ):
        assert_same_rows(
            query(spark, tmp_path, irradiance_dir=tmp_path / "sun"),
            query(spark, awkward_dir),
        )


def test_reports_from_stored_estimates_do_not_require_input_tables(
    spark, awkward_dir, tmp_path
):
    write_dataset(
        estimates.zip_potential(spark, awkward_dir), tmp_path / "estimates", "year"
    )
    for query in markets.state_market_size, markets.top_zips, markets.market_slice:
        assert_same_rows(
            query(spark, tmp_path, estimates_dir=tmp_path / "estimates"),
            query(spark, awkward_dir),
        )


@pytest.mark.parametrize("stop_at", [2, 3])
def test_restatement_matches_full_recompute_on_corrected_matrix(
    spark, awkward_dir, tmp_path, stop_at
):
    inputs = QueryInputs(spark, awkward_dir)
    store = RestatedEstimates(spark, tmp_path / "store")
    store.load(inputs.planes, inputs.zip_points, *inputs.sun())
    [unaffected_partition] = (
        folder for folder in store.estimates.folders() if folder.endswith("2007")
    )
    with stopped_at_commit(stop_at):
        store.restate(inputs.readings, *inputs.sun())
    change_log = jobs.restate_estimates(spark, awkward_dir, tmp_path / "store")
    assert_same_rows(
        change_log, run_sql(plain_sql.build_statement("restate_estimates"), awkward_dir)
    )
    rerun_log = store.restate(inputs.readings, *inputs.sun())
    assert_same_rows(
        rerun_log.selectExpr("old_power AS new_power"), change_log.select("new_power")
    )

    corrected_matrix = quarantine.merge_feed(
        inputs.readings, *inputs.sun(), tmp_path / "merged"
    ).matrix
    annual = irradiance.compute_annual_irradiance(
        corrected_matrix, inputs.sites, inputs.files, inputs.sites.columns
    )
    assert_same_rows(
        store.totals.read(), annual.select(schemas.SITE_TOTALS_SCHEMA.names)
    )
    assert_same_rows(
        store.estimates.read(),
        potential.zip_potential(inputs.planes, inputs.zip_points, annual),
    )
    assert unaffected_partition in store.estimates.folders()
