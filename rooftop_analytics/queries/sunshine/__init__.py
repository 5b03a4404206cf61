"""Irradiance queries by site, cell and ZIP, and data quality checks on the measurements."""

from pyspark.sql import DataFrame, SparkSession

from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import (
    diagnostics,
    irradiance,
    local_irradiance,
    series_quality,
    typical_year,
)
from rooftop_analytics.queries.inputs import QueryInputs
from rooftop_analytics.sinks.parquet import write_dataset
from rooftop_analytics.workspace import resolve_output_folder


def site_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each year's matrix is consistent with the site metadata, as a pre-ingestion check."""
    return irradiance.build_site_count_report(*QueryInputs(spark, data_dir).sun())


def site_annual_ghi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's annual irradiance with its ID, location and sample count."""
    inputs = QueryInputs(spark, data_dir)
    fields = ["latitude", "longitude", "elevation_m"]
    annual_df = irradiance.compute_annual_irradiance(*inputs.sun(), fields)
    return annual_df.select("site_id", "year", *fields, "n_samples", "ghi")


def attach_site_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual totals joined with site coordinates, in the ingest job's output schema."""
    return (
        QueryInputs(spark, data_dir)
        .annual()
        .select(*irradiance.COORDINATE_COLUMNS, "ghi", "year")
    )


def cell_mean_ghi(
    spark: SparkSession, data_dir: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Compute mean annual irradiance per grid cell across all years."""
    return irradiance.cell_means(
        QueryInputs(spark, data_dir).annual(), precision
    ).select("geohash", "avg_ghi")


def cell_year_mean_ghi(
    spark: SparkSession, data_dir: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Compute mean annual irradiance per grid cell and year, along with the mean across all years."""
    cell_years_df = irradiance.compute_cell_year_means(
        QueryInputs(spark, data_dir).annual(), precision
    )
    return irradiance.with_all_years_mean(cell_years_df)


def cell_ghi_trend(
    spark: SparkSession, data_dir: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Compute each cell's irradiance trend and interannual variability to assess how stable its estimates are."""
    return irradiance.compute_cell_trends(
        irradiance.compute_cell_year_means(
            QueryInputs(spark, data_dir).annual(), precision
        )
    )


def cell_mean_error(
    spark: SparkSession, data_dir: str, precisions: tuple[int, ...] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Compute the leave-one-out error of predicting a site from its cell mean, at each grid precision."""
    return diagnostics.cell_mean_error(
        QueryInputs(spark, data_dir).annual(), precisions
    )


def irradiance_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, out-of-range and stuck samples per site and year, all of which distort annual totals."""
    inputs = QueryInputs(spark, data_dir)
    return series_quality.profile_series(inputs.matrix, inputs.files)


def irradiance_gap_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair gaps and spikes in each series, write the result, and return the totals before and after."""
    inputs = QueryInputs(spark, data_dir)
    repaired_df = series_quality.fill_gaps(inputs.matrix, inputs.files)
    return write_dataset(
        repaired_df, resolve_output_folder(spark, output_dir, "repaired"), "year"
    ).drop("ghi_daily")


def site_outliers(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Compare each annual total with its cell's median to find outlier sites that skew the cell mean."""
    return series_quality.site_outliers(
        QueryInputs(spark, data_dir).annual(), tolerance=tolerance
    )


def dark_spells(
    spark: SparkSession, data_dir: str, below: float = 1500.0, min_days: int = 3
) -> DataFrame:
    """Find each site's runs of consecutive low-irradiance days, which energy storage must cover."""
    inputs = QueryInputs(spark, data_dir)
    return series_quality.dark_spells(inputs.matrix, inputs.files, below, min_days)


def typical_weather_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each site's most representative historical months to form a typical year for sizing installations."""
    inputs = QueryInputs(spark, data_dir)
    return typical_year.select_typical_months(inputs.matrix, inputs.files)


def zip_interpolated_ghi(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Interpolate annual irradiance at each ZIP from its nearest sites, avoiding discontinuities at cell edges."""
    inputs = QueryInputs(spark, data_dir)
    return local_irradiance.interpolate_at_zips(inputs.zip_points, inputs.annual(), k)


def zip_bounds_ghi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and range of annual irradiance in each ZIP's bounding box, for ZIPs too large for one point."""
    inputs = QueryInputs(spark, data_dir)
    return local_irradiance.summarise_within_bounds(
        inputs.zip_directory, inputs.annual()
    )
