"""Monthly and interannual variability of solar yield."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    dayofmonth,
    dayofyear,
    exists,
    explode,
    expr,
    floor,
    get,
    last_day,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from rooftop_analytics.functions import series
from rooftop_analytics.functions.columns import ColumnOrName, as_column, evaluate_once
from rooftop_analytics.functions.energy import developable_area, solar_energy
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import irradiance, potential


def compute_site_month_sums(
    matrix: DataFrame, files: DataFrame, clean: bool = False
) -> DataFrame:
    """Return twelve rows per site and year, with each ``month``'s ``n_samples`` and their scaled sum ``ghi``.

    By default, samples past the end of the year count towards December, so the months sum to the annual
    total. With ``clean``, those trailing samples and all implausible samples are dropped.
    """
    first_day = series.first_of_month("month")
    slice_length = dayofmonth(last_day(first_day))
    samples = col("samples")
    if clean:
        filtered_samples = F.filter(
            samples,
            lambda sample: series.is_plausible(sample / col("psm_scale_factor")),
        )
    else:
        filtered_samples = array_compact(samples)
        slice_length = when(col("month") == 12, size("ghi_raw")).otherwise(slice_length)
    raw_sum = when(size(samples) <= 31, series.block_sum("samples", 31)).otherwise(
        series.total(samples)
    )
    return (
        irradiance.with_scale_factor(matrix, files)
        .withColumn("month", explode(expr("sequence(1, 12)")))
        .withColumn("samples", F.slice("ghi_raw", dayofyear(first_day), slice_length))
        .withColumn(
            "is_flawless",
            evaluate_once(series.is_flawless(samples, "psm_scale_factor")),
        )
        .withColumn(
            "samples", when(col("is_flawless"), samples).otherwise(filtered_samples)
        )
        .select(
            "site_id",
            "year",
            "month",
            size(samples).alias("n_samples"),
            (raw_sum / col("psm_scale_factor")).alias("ghi"),
        )
    )


def pooled_mean(sums: ColumnOrName, counts: ColumnOrName) -> Column:
    """Aggregate sums and counts into a pooled mean, or null if the total count is zero.

    Each sum must be below ten million. Decimal arithmetic keeps the result independent of row order.
    """
    return try_divide(
        F.sum(as_column(sums).cast("decimal(18, 11)")).cast("double"), F.sum(counts)
    )


def monthly_zip_potential(
    planes: DataFrame,
    zip_points: DataFrame,
    matrix: DataFrame,
    sites: DataFrame,
    files: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Compute monthly irradiance and energy for each estimated ZIP group. The months sum to its annual values."""
    measured_site_years = matrix.filter(
        exists("ghi_raw", lambda sample: sample.isNotNull())
    )
    cell_month_means = (
        compute_site_month_sums(measured_site_years, files)
        .join(irradiance.assign_site_cells(sites, precision), "site_id")
        .groupBy("geohash", "year", "month")
        .agg(avg("ghi").alias("avg_ghi"))
    )
    return (
        _compute_zip_areas(planes, zip_points, precision)
        .join(cell_month_means, ["geohash", "year"])
        .select(
            *potential.ZIP_GROUP_KEYS,
            "month",
            "avg_ghi",
            solar_energy("area").alias("solar_power"),
        )
    )


def weather_year_range(
    planes: DataFrame,
    zip_points: DataFrame,
    annual_ghi: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Compute each ZIP group's minimum, median and maximum yield across all recorded years for its cell.

    ``p90_power`` is the yield exceeded in 90% of years (the 10th percentile).
    """
    cell_histories = (
        irradiance.compute_cell_year_means(annual_ghi, precision)
        .groupBy("geohash")
        .agg(collect_list("avg_ghi").alias("one_per_year"))
    )
    yields = sort_array(
        transform("one_per_year", lambda ghi: solar_energy("area", ghi))
    )
    return (
        _compute_zip_areas(planes, zip_points, precision)
        .join(cell_histories, "geohash")
        .withColumn("yields", yields)
        .select(
            *potential.ZIP_GROUP_KEYS,
            size("yields").alias("n_years"),
            array_min("yields").alias("worst_power"),
            _quantile(col("yields"), 0.1).alias("p90_power"),
            _quantile(col("yields"), 0.5).alias("p50_power"),
            array_max("yields").alias("best_power"),
        )
    )


def _compute_zip_areas(
    planes: DataFrame, zip_points: DataFrame, precision: int
) -> DataFrame:
    totals = potential.with_zip_geohash(
        potential.compute_area_totals(planes), zip_points, precision
    )
    area = developable_area("tot_flatarea_m2", "tot_slopearea_m2")
    return totals.withColumn("area", area).filter("area IS NOT NULL")


def _quantile(sorted_values: Column, fraction: float) -> Column:
    position = (size(sorted_values) - 1) * fraction
    lower, upper = (
        get(sorted_values, round_fn(position).cast("int")) for round_fn in (floor, ceil)
    )
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position % 1)
    )
