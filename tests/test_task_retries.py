"""Tests that results stay correct when tasks fail after processing their rows and are retried."""

from pyspark.sql import functions as F

from rooftop_analytics.operators import local_irradiance, potential
from rooftop_analytics.queries import plain_sql
from rooftop_analytics.queries.inputs import QueryInputs
from rooftop_analytics.workspace import checkpoint_with_metrics
from tests.comparison import assert_same_rows, run_sql
from tests.stops import fail_first_attempt


def test_checkpoint_metrics_do_not_double_count_retried_rows(spark):
    checkpoint = checkpoint_with_metrics(
        fail_first_attempt(spark.range(100)), total=F.sum("id")
    )
    assert (checkpoint.rows, checkpoint.metrics["total"], checkpoint.frame.count()) == (
        100,
        4950,
        100,
    )


def test_salted_plane_potential_matches_sql_after_retries(
    spark, awkward_dir, without_broadcasts
):
    planes, zip_points, annual = QueryInputs(spark, awkward_dir).roofs_and_sun()
    actual = potential.plane_potential(fail_first_attempt(planes), zip_points, annual)
    assert_same_rows(
        actual, run_sql(plain_sql.build_statement("plane_potential"), awkward_dir)
    )


def test_nearest_site_potential_matches_sql_after_retries(spark, awkward_dir):
    planes, zip_points, annual = QueryInputs(spark, awkward_dir).roofs_and_sun()
    actual = local_irradiance.nearest_site_potential(
        fail_first_attempt(planes), zip_points, fail_first_attempt(annual)
    )
    assert_same_rows(
        actual,
        run_sql(plain_sql.build_statement("nearest_site_potential"), awkward_dir),
    )
