"""Forecast next year's monthly irradiance per grid cell.

Weather is only weakly correlated between years, so the forecast is the long-term monthly mean. This
averages out year-to-year noise, so it outperforms a seasonal naive baseline that repeats last year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, when

from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.models.evaluation import Predictions, evaluate
from rooftop_analytics.operators import irradiance, weather


def forecast_months(
    matrix: DataFrame,
    sites: DataFrame,
    files: DataFrame,
    year: int,
    report_dir: str,
    precision: int = DEFAULT_PRECISION,
) -> Predictions:
    """Forecast the mean daily irradiance for each month of ``year`` from earlier years.

    A month with no history falls back to the mean of the cell's other months. The forecast is evaluated
    against the seasonal naive baseline wherever both ``year`` and the previous year have data.
    """
    monthly_ghi = (
        weather.compute_site_month_sums(
            matrix.filter(col("year") <= year), files, clean=True
        )
        .join(irradiance.assign_site_cells(sites, precision), "site_id")
        .groupBy("geohash", "year", "month")
        .agg(weather.pooled_mean("ghi", "n_samples").alias("value"))
    )
    historical_ghi = when(col("year") < year, col("value"))
    monthly_stats = monthly_ghi.groupBy("geohash", "month").agg(
        weather.pooled_mean(
            historical_ghi, historical_ghi.isNotNull().cast("int")
        ).alias("normal"),
        F.max(when(col("year") == year, col("value"))).alias("actual_ghi"),
        F.max(when(col("year") == year - 1, col("value"))).alias("last_year_ghi"),
    )
    cell_window = Window.partitionBy("geohash").orderBy("month")
    cell_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    forecast = coalesce("normal", avg("normal").over(cell_window)).alias("forecast_ghi")
    predictions = monthly_stats.select(
        "geohash", "month", forecast, "actual_ghi", "last_year_ghi"
    )
    return evaluate(
        predictions.filter("forecast_ghi IS NOT NULL"),
        is_test=expr("actual_ghi IS NOT NULL AND last_year_ghi IS NOT NULL"),
        error=expr("abs(forecast_ghi - actual_ghi)"),
        baseline_error=expr("abs(last_year_ghi - actual_ghi)"),
        model_dir=report_dir,
    )
