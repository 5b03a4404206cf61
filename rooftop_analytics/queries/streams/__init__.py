"""Streaming jobs that process all available data and then stop. Each returns its output table.

When rerun with the same ``output_dir``, a job reads only the files that have arrived since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftop_analytics.queries.inputs import QueryInputs
from rooftop_analytics.streaming.matrices import IrradianceIngest
from rooftop_analytics.streaming.readings import CellWeeks, FeedGaps, SiteTotals
from rooftop_analytics.streaming.roofs import PlaneEstimates, ZipEstimates
from rooftop_analytics.workspace import resolve_output_folder


def stream_ingest_irradiance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append site totals and update the cell means as matrix files arrive."""
    inputs = QueryInputs(spark, data_dir)
    job = IrradianceIngest(
        resolve_output_folder(spark, output_dir, "cell-means"),
        inputs.sites,
        inputs.files,
    )
    return job.catch_up(inputs.stream("ghi_matrix"))


def stream_site_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each site's year-to-date irradiance from the readings stream."""
    inputs = QueryInputs(spark, data_dir)
    job = SiteTotals(
        resolve_output_folder(spark, output_dir, "site-totals"), inputs.files
    )
    return job.catch_up(inputs.stream("readings"))


def stream_cell_weekly_ghi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each cell's weekly mean irradiance, using event time rather than arrival time."""
    inputs = QueryInputs(spark, data_dir)
    job = CellWeeks(
        resolve_output_folder(spark, output_dir, "cell-weeks"),
        inputs.sites,
        inputs.files,
    )
    return job.catch_up(inputs.stream("readings"))


def stream_feed_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_hours: int = 48,
) -> DataFrame:
    """Maintain a table of outages during which a site sent no readings."""
    job = FeedGaps(
        spark, resolve_output_folder(spark, output_dir, "feed-gaps"), max_hours
    )
    return job.catch_up(QueryInputs(spark, data_dir).stream("readings"))


def stream_zip_potential(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the per-ZIP estimates as roof files arrive."""
    inputs = QueryInputs(spark, data_dir)
    job = ZipEstimates(
        resolve_output_folder(spark, output_dir, "zip-estimates"),
        inputs.zip_points,
        inputs.annual(),
    )
    return job.catch_up(inputs.stream("rooftop_planes"))


def stream_plane_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append an estimate for each incoming plane, deduplicating repeated deliveries."""
    inputs = QueryInputs(spark, data_dir)
    job = PlaneEstimates(
        resolve_output_folder(spark, output_dir, "planes"),
        inputs.zip_points,
        inputs.annual(),
    )
    return job.catch_up(inputs.stream("rooftop_planes"))
