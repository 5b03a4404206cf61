"""End-to-end batch jobs, sources and sinks. Each job returns the rows it wrote."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.functions.places import FIRST_YEAR, LAST_YEAR
from rooftop_analytics.operators import irradiance
from rooftop_analytics.plans import ingest, quarantine, refresh
from rooftop_analytics.plans.restatement import RestatedEstimates
from rooftop_analytics.plans.roof_store import IncrementalZipEstimates, PlaneStore
from rooftop_analytics.queries.inputs import QueryInputs
from rooftop_analytics.sinks.parquet import write_years
from rooftop_analytics.sources.by_year import read_years
from rooftop_analytics.sources.tables import require_in_every_file
from rooftop_analytics.workspace import resolve_output_folder


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw roof planes and validate them against their declared schema."""
    return QueryInputs(spark, data_dir).planes


def parquet_year_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write annual irradiance to Parquet partitioned by year (all years by default), without validating site counts."""
    inputs = QueryInputs(spark, data_dir)
    path = resolve_output_folder(spark, output_dir, "irradiance")
    if years is None:
        years_df = irradiance.with_scale_factor(
            inputs.matrix.select("year").distinct(), inputs.files
        )
        years = [row.year for row in years_df.collect()]
    annual_df = inputs.annual().select(*schemas.ANNUAL_IRRADIANCE_SCHEMA.names)
    write_years(annual_df, path, years, mode)
    return read_years(spark, path, schemas.ANNUAL_IRRADIANCE_SCHEMA, years)


def ingest_irradiance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    fields: tuple[str, ...] = irradiance.COORDINATE_COLUMNS,
    mode: str = "errorifexists",
) -> DataFrame:
    """Validate each yearly matrix and write its per-site totals, stopping at the first invalid year."""
    inputs = QueryInputs(spark, data_dir)
    source = ingest.TableIrradianceSource(*inputs.sun())
    path = resolve_output_folder(spark, output_dir, "irradiance")
    return ingest.ingest_years(source, first_year, last_year, path, fields, mode).stored


def refresh_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: tuple[tuple[int, int], ...] = ((FIRST_YEAR, LAST_YEAR), (2005, 2009)),
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Ingest, estimate and write each year range in ``runs``. Each run overwrites only its own years."""
    inputs = QueryInputs(spark, data_dir)
    source = ingest.TableIrradianceSource(*inputs.sun())
    root = resolve_output_folder(spark, output_dir, "refresh")
    irradiance_dir = filesystem.join(root, "irradiance")
    estimates_dir = filesystem.join(root, "estimates")
    for first_year, last_year in runs:
        refresh.refresh_years(
            source,
            inputs.planes,
            inputs.zip_points,
            first_year,
            last_year,
            irradiance_dir,
            estimates_dir,
            precision,
        )
    return refresh.read_estimates(spark, estimates_dir)


def rooftop_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid planes and quarantine the rest. Return the quarantined planes with their rejection reasons."""
    inputs = QueryInputs(spark, data_dir)
    require_in_every_file(inputs.planes, inputs.planes.columns)
    path = resolve_output_folder(spark, output_dir, "validation")
    validation_result = quarantine.validate_planes(
        inputs.planes, inputs.zip_points, path
    )
    return validation_result.quarantined.select("gid", "folder", "reasons")


def rooftop_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: int = 2011,
) -> DataFrame:
    """Load the earlier deliveries into a table of current planes, then upsert the later ones."""
    planes_df = QueryInputs(spark, data_dir).planes
    store = PlaneStore(spark, resolve_output_folder(spark, output_dir, "planes"))
    is_initial_load = col("delivered_at") < datetime(
        first_load_before, 1, 1, tzinfo=UTC
    )
    store.merge(planes_df.filter(is_initial_load))
    store.merge(planes_df.filter(~is_initial_load))
    return store.read()


def incremental_zip_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stops: tuple[int, ...] = (2011, 2015),
) -> DataFrame:
    """Incrementally update estimates to the start of each year in ``stops``, then process the remaining deliveries."""
    planes_df, zip_points_df, annual_df = QueryInputs(spark, data_dir).roofs_and_sun()
    estimates = IncrementalZipEstimates(
        resolve_output_folder(spark, output_dir, "incremental"),
        zip_points_df,
        annual_df,
    )
    for year in stops:
        estimates.update(planes_df, before=datetime(year, 1, 1, tzinfo=UTC))
    estimates.update(planes_df)
    return estimates.read()


def matrix_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's corrections and new samples into the yearly matrices and write the result."""
    inputs = QueryInputs(spark, data_dir)
    path = resolve_output_folder(spark, output_dir, "merged")
    return quarantine.merge_feed(inputs.readings, *inputs.sun(), path).matrix


def restate_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's corrections to stored totals and estimates. Return the values before and after."""
    inputs = QueryInputs(spark, data_dir)
    store = RestatedEstimates(
        spark, resolve_output_folder(spark, output_dir, "restated")
    )
    store.load(inputs.planes, inputs.zip_points, *inputs.sun())
    return store.restate(inputs.readings, *inputs.sun())
