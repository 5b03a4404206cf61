"""Aggregate yearly time-by-site irradiance matrices into annual site totals and grid cell means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    regr_slope,
    size,
    stddev_samp,
)

from rooftop_analytics.functions import series
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION, geohash
from rooftop_analytics.functions.sphere import is_valid_point

COORDINATE_COLUMNS = ("latitude", "longitude")

_SAMPLES_PER_BLOCK = 8
_HAS_USABLE_FACTOR = "psm_scale_factor > 0 AND NOT isnan(psm_scale_factor)"


def get_year_headers(files: DataFrame) -> DataFrame:
    """Return ``psm_scale_factor`` and ``n_steps`` per year. Spark broadcasts the result if it is small enough.

    If a year has several files, prefer those with a valid scale factor, then the file name that sorts last.
    """
    preferred_header = f"max(struct({_HAS_USABLE_FACTOR}, file_name, psm_scale_factor, n_steps)) AS header"
    headers = files.groupBy("year").agg(expr(preferred_header))
    return headers.select("year", "header.psm_scale_factor", "header.n_steps")


def get_valid_headers(files: DataFrame) -> DataFrame:
    """Return the yearly headers that have a valid scale factor."""
    return get_year_headers(files).filter(_HAS_USABLE_FACTOR)


def with_scale_factor(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add the ``psm_scale_factor`` of each row's year, dropping years without a positive factor."""
    return df.join(get_valid_headers(files).drop("n_steps"), "year")


def with_year_length(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add the ``n_steps`` of each row's year; null if the year has no header."""
    return df.join(get_year_headers(files).drop("psm_scale_factor"), "year", "left")


def site_totals(matrix: DataFrame, files: DataFrame) -> DataFrame:
    """Compute ``n_samples`` and the annual total ``ghi`` in Wh/m2 per site and year.

    Samples are summed as 64-bit integers and scaled once, so totals are exact. No data cleaning is
    applied: see ``operators.series_quality`` for that.
    """
    # Blocks are aggregated map-side, so only one narrow row per site and year is shuffled.
    raw_sums = (
        matrix.selectExpr(
            "*", f"explode(sequence(0, size(ghi_raw), {_SAMPLES_PER_BLOCK})) AS start"
        )
        .groupBy("site_id", "year")
        .agg(
            F.sum(series.block_count("ghi_raw", _SAMPLES_PER_BLOCK, "start"))
            .cast("int")
            .alias("n_samples"),
            F.sum(series.block_sum("ghi_raw", _SAMPLES_PER_BLOCK, "start")).alias(
                "raw_sum"
            ),
        )
    )
    ghi_expr = "if(n_samples > 0, raw_sum / psm_scale_factor, NULL) AS ghi"
    return with_scale_factor(raw_sums, files).selectExpr(
        "site_id", "year", "n_samples", ghi_expr
    )


def with_site_metadata(
    totals: DataFrame, sites: DataFrame, fields: Sequence[str] = COORDINATE_COLUMNS
) -> DataFrame:
    """Join the given ``fields`` of ``sites`` on ``site_id``, dropping unknown sites."""
    return totals.join(sites.select(*dict.fromkeys(["site_id", *fields])), "site_id")


def compute_annual_irradiance(
    matrix: DataFrame,
    sites: DataFrame,
    files: DataFrame,
    fields: Sequence[str] = COORDINATE_COLUMNS,
) -> DataFrame:
    """Compute annual totals for every known site and add the given metadata fields."""
    return with_site_metadata(site_totals(matrix, files), sites, fields)


def build_site_count_report(
    matrix: DataFrame, sites: DataFrame, files: DataFrame
) -> DataFrame:
    """Reconcile each year's matrix columns against the site metadata and the file header."""
    column_checks = (
        with_year_length(
            matrix.select("site_id", "year", size("ghi_raw").alias("length")), files
        )
        .join(sites.select("site_id", lit(True).alias("known")), "site_id", "left")
        .selectExpr(
            "year",
            "known IS NULL AS unknown",
            "NOT (length <=> n_steps) AS wrong_length",
        )
    )
    counts = (
        column_checks.unionByName(files.select("year"), allowMissingColumns=True)
        .groupBy("year")
        .agg(
            lit(sites.count()).cast("long").alias("n_sites"),
            count("unknown").alias("n_columns"),
            count_if("unknown").alias("n_unknown"),
            count_if("wrong_length").alias("n_wrong_length"),
        )
    )
    return counts.selectExpr(
        "year",
        "n_sites",
        "n_columns",
        "n_sites - n_columns + n_unknown AS n_missing",
        "n_unknown",
        "n_wrong_length",
        "n_sites = n_columns AS counts_agree",
    )


def filter_valid_totals(annual_totals: DataFrame) -> DataFrame:
    """Return the annual totals with a non-null ``ghi`` and valid coordinates."""
    return annual_totals.filter(col("ghi").isNotNull() & is_valid_point())


def assign_site_cells(
    sites: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Return ``site_id`` and ``geohash`` for sites with valid coordinates."""
    return sites.filter(is_valid_point()).select(
        "site_id", geohash(precision=precision).alias("geohash")
    )


def cell_means(
    annual_totals: DataFrame, precision: int = DEFAULT_PRECISION, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the unweighted mean ``avg_ghi`` and count ``n_sites`` of totals per grid cell, across all years."""
    return (
        filter_valid_totals(annual_totals)
        .groupBy(geohash(precision=precision).alias("geohash"), *by)
        .agg(count("*").alias("n_sites"), avg("ghi").alias("avg_ghi"))
    )


def compute_cell_year_means(
    annual_totals: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Compute the unweighted mean ``avg_ghi`` and count ``n_sites`` of totals per grid cell and year."""
    return cell_means(annual_totals, precision, by=["year"])


def with_all_years_mean(cell_year_means: DataFrame) -> DataFrame:
    """Add ``all_years_ghi``: the cell's mean across all years, with every annual total weighted equally."""
    cell_window = Window.partitionBy("geohash")
    ghi_sum = F.sum(col("avg_ghi") * col("n_sites")).over(cell_window)
    return cell_year_means.withColumn(
        "all_years_ghi", ghi_sum / F.sum("n_sites").over(cell_window)
    )


def compute_cell_trends(cell_year_means: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute the mean, sample standard deviation and least-squares slope of each cell's yearly means."""
    return (
        cell_year_means.groupBy("geohash")
        .agg(
            count("*").cast("int").alias("n_years"),
            avg("avg_ghi").alias("mean_ghi"),
            stddev_samp("avg_ghi").alias("stddev_ghi"),
            regr_slope("avg_ghi", "year").alias("slope_per_year"),
        )
        .filter(col("n_years") >= min_years)
    )
