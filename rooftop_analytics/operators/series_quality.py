"""Data quality checks, gap filling and low-irradiance detection for the daily irradiance series.

Each site-year is stored as one array, so adjacent samples can be compared without a window. Samples
are filtered map-side, and only the relevant ones are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    flatten,
    get,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from rooftop_analytics.functions import series
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION, geohash
from rooftop_analytics.operators import irradiance
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.operators.ranking import compute_exact_medians
from rooftop_analytics.workspace import checkpoint


def _scale_sample(sample: Column) -> Column:
    return sample / col("psm_scale_factor")


def _sample_at_offset(offset: int) -> Column:
    return get("ghi_raw", col("step") + offset)


def profile_series(matrix: DataFrame, files: DataFrame) -> DataFrame:
    """Count missing, out-of-range and valid samples per site-year, and find the longest gap and stuck run."""
    step = col("step")
    sample = col("sample")
    length = col("length")
    starts_run = col("starts_run")
    ends_run = col("ends_run")
    is_invalid = ~series.is_plausible(_scale_sample(sample)).eqNullSafe(True)
    # Run-length encoding needs only the boundaries of each run. Valid single-sample runs can be skipped.
    run_boundaries = (
        irradiance.with_scale_factor(matrix, files)
        .selectExpr(
            "*",
            "size(ghi_raw) AS n_steps",
            "posexplode_outer(ghi_raw) AS (step, sample)",
        )
        .withColumn(
            "starts_run", (step == 0) | ~sample.eqNullSafe(_sample_at_offset(-1))
        )
        .withColumn(
            "ends_run",
            (step == col("n_steps") - 1) | ~sample.eqNullSafe(_sample_at_offset(1)),
        )
        .filter(
            (zeroifnull(step) == 0)
            | (starts_run != ends_run)
            | (starts_run & is_invalid)
        )
    )
    run_end = lead(step).over(Window.partitionBy("site_id", "year").orderBy(step))
    runs = run_boundaries.withColumn(
        "length", when(starts_run, when(ends_run, 1).otherwise(run_end - step + 1))
    )

    def count_samples(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, length))).cast("int")

    n_valid = col("n_steps") - count_samples(is_invalid)
    return (
        runs.groupBy("site_id", "year", "n_steps")
        .agg(
            count_samples(sample.isNull()).alias("n_missing"),
            count_samples(sample < 0).alias("n_negative"),
            count_samples(is_invalid & (sample > 0)).alias("n_too_high"),
            n_valid.alias("n_good"),
            zeroifnull(F.max(when(sample.isNull(), length))).alias("longest_gap"),
            greatest(
                F.max(when(sample.isNotNull(), length)), least(n_valid, lit(1))
            ).alias("longest_stuck"),
        )
        .drop("n_steps")
    )


def fill_gaps(matrix: DataFrame, files: DataFrame) -> DataFrame:
    """Return the scaled series ``ghi_daily`` per site-year, with missing and out-of-range samples imputed.

    Interior gaps are linearly interpolated; leading and trailing gaps use the nearest valid sample.
    ``ghi_good`` and ``ghi_filled`` are the totals before and after imputation. If there are no valid
    samples, the series values and both totals are null.
    """
    daily = col("daily")
    invalid_positions = series.positions_where(
        daily, lambda ghi: ~series.is_plausible(ghi).eqNullSafe(True)
    )
    invalid_positions = when(
        series.is_flawless("ghi_raw", "psm_scale_factor"), array()
    ).otherwise(invalid_positions)

    def interpolate_gap(gap: Column) -> Column:
        left = get(daily, gap["start"] - 1)
        right = get(daily, gap["start"] + gap["length"])
        start = coalesce(left, right)
        end = coalesce(right, left)
        steps = sequence(lit(1), gap["length"])
        values = transform(
            steps, lambda step: start + (end - start) * step / (gap["length"] + 1)
        )
        return struct(gap["start"].alias("start"), values.alias("values"))

    imputed_values = flatten("patches.values")
    has_valid_samples = size(imputed_values) < size(daily)
    return (
        irradiance.with_scale_factor(matrix, files)
        .withColumn("daily", transform("ghi_raw", _scale_sample))
        .withColumn(
            "patches", transform(series.runs(invalid_positions), interpolate_gap)
        )
        .withColumn(
            "ghi_daily",
            when(size("patches") == 0, daily).otherwise(
                series.splice(daily, "patches")
            ),
        )
        .withColumn(
            "ghi_filled", when(has_valid_samples, series.total("ghi_daily", 0.0))
        )
        .select(
            "site_id",
            "year",
            when(has_valid_samples, size(imputed_values))
            .otherwise(0)
            .alias("n_filled"),
            (col("ghi_filled") - series.total(imputed_values, 0.0)).alias("ghi_good"),
            "ghi_filled",
            "ghi_daily",
        )
    )


def dark_spells(
    matrix: DataFrame, files: DataFrame, threshold: float = 1500.0, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` days below ``threshold`` Wh/m2 per site. Runs can span years."""

    def is_dark(sample: Column) -> Column:
        return (_scale_sample(sample) < threshold) & (sample >= 0)

    step = col("step")
    sample = col("sample")
    last_step = col("last_step")
    may_extend_run = (
        is_dark(_sample_at_offset(-1))
        | is_dark(_sample_at_offset(1))
        | (step == 0)
        | (step == last_step)
    )
    dark_days = (
        irradiance.with_scale_factor(matrix, files)
        .filter(series.first_of_year().isNotNull())
        .withColumn("last_step", series.days_in_year() - 1)
        .selectExpr("*", "posexplode(ghi_raw) AS (step, sample)")
        .filter(
            is_dark(sample) & (step <= last_step) & (may_extend_run | lit(min_days < 2))
        )
        .select(
            "site_id",
            date_add(series.first_of_year(), step).alias("day"),
            _scale_sample(sample).alias("ghi"),
        )
    )
    # Gaps and islands: the date minus its row number is constant within a run of consecutive days.
    spell_key = date_sub(
        "day", row_number().over(Window.partitionBy("site_id").orderBy("day"))
    )
    return (
        dark_days.withColumn("spell", spell_key)
        .groupBy("site_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            count("*").cast("int").alias("n_days"),
            F.sum("ghi").alias("ghi"),
        )
        .filter(col("n_days") >= min_days)
        .drop("spell")
    )


def site_outliers(
    annual: DataFrame,
    precision: int = DEFAULT_PRECISION,
    tolerance: float = 0.1,
    min_sites: int = 3,
) -> DataFrame:
    """Compare each annual total with the median for its cell and year, and flag outliers."""
    group_keys = ["geohash", "year"]
    totals = checkpoint(
        irradiance.filter_valid_totals(annual).select(
            "site_id", "year", geohash(precision=precision).alias("geohash"), "ghi"
        )
    )
    ratio = when(col("median") > 0, col("ghi") / col("median"))
    # Round so that floating-point error does not flag a total that is exactly at the tolerance.
    exceeds_tolerance = F.round(F.abs(ratio - 1), 12) > tolerance
    return lookup_join(
        totals,
        compute_exact_medians(totals, group_keys, "ghi", ["site_id"]),
        group_keys,
    ).select(
        "site_id",
        "year",
        "geohash",
        col("group_rows").alias("n_sites"),
        "ghi",
        col("median").alias("median_ghi"),
        ratio.alias("ratio"),
        ((col("group_rows") >= min_sites) & exceeds_tolerance)
        .eqNullSafe(True)
        .alias("is_outlier"),
    )
