"""Model training and scoring queries. Models and their holdout errors are written to ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from rooftop_analytics.functions.places import LAST_YEAR
from rooftop_analytics.models import (
    climate_zones,
    forecast,
    site_ghi,
    slope_area,
    zip_area,
)
from rooftop_analytics.operators import irradiance
from rooftop_analytics.queries.inputs import QueryInputs
from rooftop_analytics.workspace import resolve_output_folder


def solar_climate_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_zones: int = 6
) -> DataFrame:
    """Cluster sites into zones with similar seasonal irradiance profiles."""
    inputs = QueryInputs(spark, data_dir)
    profiles_df = climate_zones.seasonal_profiles(inputs.matrix, inputs.files)
    return climate_zones.train_zone_model(
        profiles_df, resolve_output_folder(spark, output_dir, "zones"), n_zones
    )


def site_ghi_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict typical annual irradiance from coordinates and elevation."""
    inputs = QueryInputs(spark, data_dir)
    totals_df = irradiance.site_totals(inputs.matrix, inputs.files)
    return site_ghi.train_typical_ghi_model(
        inputs.sites, totals_df, resolve_output_folder(spark, output_dir, "site-ghi")
    ).rows


def unsurveyed_zip_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict developable roof area for every ZIP from census features, training on the surveyed ZIPs."""
    inputs = QueryInputs(spark, data_dir)
    model_dir = resolve_output_folder(spark, output_dir, "zip-area")
    return zip_area.train_zip_area_model(
        inputs.zip_directory, inputs.planes, model_dir
    ).rows


def slope_area_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the sloped area of every plane so that planes missing it can be included in estimates."""
    model_dir = resolve_output_folder(spark, output_dir, "slope-area")
    return slope_area.train_slope_area_model(
        QueryInputs(spark, data_dir).planes, model_dir
    ).rows


def monthly_ghi_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = LAST_YEAR,
) -> DataFrame:
    """Forecast each cell's monthly irradiance from prior years and return it alongside the actuals."""
    inputs = QueryInputs(spark, data_dir)
    report_dir = resolve_output_folder(spark, output_dir, "forecast")
    return forecast.forecast_months(*inputs.sun(), year, report_dir).rows
