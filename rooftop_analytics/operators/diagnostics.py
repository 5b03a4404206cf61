"""Diagnostics for the per-ZIP estimate: coverage, ZIP geocoding error and sensitivity to geohash precision."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.functions.places import padded_zip
from rooftop_analytics.operators import geocoding, irradiance, potential
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import checkpoint


def estimate_coverage(
    planes: DataFrame,
    zip_points: DataFrame,
    annual: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Aggregate ZIP groups, planes and area by year, state and ``status`` (the first missing input, if any)."""
    status = F.expr("""
        CASE
            WHEN zip IS NULL OR zip = '' THEN 'no_zip'
            WHEN listed_zip IS NULL THEN 'unknown_zip'
            WHEN geohash IS NULL THEN 'no_point'
            WHEN avg_ghi IS NULL THEN 'no_irradiance'
            WHEN tot_developable_area IS NULL THEN 'no_area'
            ELSE 'estimated'
        END
    """)
    return (
        potential.zip_potential(
            planes, zip_points, annual, precision, count_planes=True
        )
        .join(
            zip_points.selectExpr("zip AS listed_zip"),
            padded_zip() == col("listed_zip"),
            "left",
        )
        .groupBy("year", "state", status.alias("status"))
        .agg(
            count("*").alias("n_groups"),
            F.sum("n_planes").alias("n_planes"),
            F.sum("tot_developable_area").alias("tot_developable_area"),
        )
    )


def location_method_gap(
    planes: DataFrame,
    zip_points: DataFrame,
    annual: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Compare each ZIP group's energy when geocoded by ZIP point and by roof outline.

    The planes are scanned once: per-ZIP totals are rolled up from the totals per ZIP and cell.
    """
    cell_year_means = checkpoint(irradiance.compute_cell_year_means(annual, precision))
    per_cell = potential.estimate_from_totals(
        potential.compute_cell_area_totals(planes, zip_points, precision),
        cell_year_means,
        keep=["n_planes"],
    ).withColumnRenamed("geohash", "roof_cell")
    agg_exprs = {
        "n_planes": "sum(n_planes)",
        "n_cells": "count(roof_cell)",
        "n_moved": "sum(if(roof_cell <=> geohash, 0, n_planes))",
        "power_by_outline": "sum(solar_power)",
    }
    per_zip = (
        potential.with_zip_geohash(per_cell, zip_points, precision)
        .groupBy(*potential.ZIP_GROUP_KEYS, "geohash")
        .agg(
            *(F.expr(expr).alias(name) for name, expr in agg_exprs.items()),
            *(
                F.sum(f"tot_{area_col}").alias(f"tot_{area_col}")
                for area_col in potential.AREA_COLUMNS
            ),
        )
    )
    return potential.estimate_from_totals(
        per_zip, cell_year_means, keep=list(agg_exprs)
    ).selectExpr(
        *potential.ZIP_GROUP_KEYS,
        "n_planes",
        "n_cells",
        "n_moved",
        "solar_power AS power_by_zip",
        "power_by_outline",
        "try_divide(power_by_outline, solar_power) AS ratio",
    )


def precision_sweep(
    planes: DataFrame,
    zip_points: DataFrame,
    annual: DataFrame,
    precisions: Sequence[int] = (2, 3, 4, 5, 6),
) -> DataFrame:
    """Count the ZIP groups with an estimate and sum their area and energy, per precision and year.

    Planes and sites are each aggregated once. Coarser cells are prefixes of the highest-precision geohashes.
    """
    totals = potential.with_zip_geohash(
        potential.compute_area_totals(planes), zip_points, max(precisions)
    )
    cell_year_means = (
        geocoding.explode_precisions(
            irradiance.compute_cell_year_means(annual, max(precisions)), precisions
        )
        .groupBy("geohash", "year")
        .agg(F.expr("sum(avg_ghi * n_sites) / sum(n_sites) AS avg_ghi"))
    )
    return (
        potential.estimate_from_totals(
            geocoding.explode_precisions(totals, precisions),
            cell_year_means,
            ["cell_precision"],
        )
        .groupBy("cell_precision", "year")
        .agg(
            count("*").alias("n_groups"),
            count("solar_power").alias("n_estimated"),
            F.expr("count(DISTINCT nvl2(solar_power, geohash, NULL)) AS n_cells"),
            F.expr(
                "sum(nvl2(solar_power, tot_developable_area, NULL)) AS estimated_area"
            ),
            F.sum("solar_power").alias("solar_power"),
        )
    )


def cell_mean_error(
    annual: DataFrame, precisions: Sequence[int] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Compute the leave-one-out error (Wh/m2) of predicting a site's total from its cell mean, per precision.

    This is the expected error for a roof, which has no site of its own. Cells with only one site
    cannot be evaluated.
    """
    geocoded = geocoding.points_to_cells(
        irradiance.filter_valid_totals(annual), max(precisions)
    )
    totals = geocoding.explode_precisions(
        checkpoint(geocoded.select("geohash", "year", "ghi")), precisions
    )
    cell_stats = totals.groupBy("geohash", "year").agg(
        count("*").alias("n"), F.sum("ghi").alias("ghi_sum")
    )
    return (
        lookup_join(totals, cell_stats.filter("n > 1"), ["geohash", "year"])
        .withColumn("error", F.expr("(ghi_sum - ghi) / (n - 1) - ghi"))
        .groupBy("cell_precision")
        .agg(
            count("*").alias("n_totals"),
            count("error").alias("n_tested"),
            F.expr("avg(abs(error)) AS mean_error"),
            F.expr("sqrt(avg(error * error)) AS rms_error"),
        )
    )
