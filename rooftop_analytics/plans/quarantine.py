"""Jobs that write valid records and quarantine invalid ones with their rejection reasons."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from rooftop_analytics.filesystem import join
from rooftop_analytics.functions.places import FIRST_YEAR, LAST_YEAR
from rooftop_analytics.operators import deliveries, feed
from rooftop_analytics.sinks.parquet import write_dataset
from rooftop_analytics.workspace import run_concurrently


@dataclass(frozen=True)
class ValidatedPlanes:
    accepted: DataFrame
    quarantined: DataFrame
    counts_per_folder: DataFrame


@dataclass(frozen=True)
class MergedFeed:
    matrix: DataFrame
    quarantined: DataFrame


def validate_planes(
    planes: DataFrame,
    zip_points: DataFrame,
    output_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> ValidatedPlanes:
    """Validate planes and write ``accepted`` (partitioned by year), ``quarantine`` and their per-folder ``counts``.

    Validation is recomputed for each of the two outputs, which costs no more than materializing its result.
    """
    validated = deliveries.with_rule_violations(
        planes, zip_points, first_year, last_year
    )
    is_valid = col("reasons") == ""
    accepted, quarantined = run_concurrently(
        planes.sparkSession,
        lambda: write_dataset(
            validated.filter(is_valid).drop("reasons"),
            join(output_dir, "accepted"),
            "year",
        ),
        lambda: write_dataset(
            validated.filter(~is_valid), join(output_dir, "quarantine")
        ),
    )
    counts = (
        accepted.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            count_if(isnull("reasons")).alias("n_accepted"),
            count("reasons").alias("n_quarantined"),
        )
    )
    return ValidatedPlanes(
        accepted, quarantined, write_dataset(counts, join(output_dir, "counts"))
    )


def merge_feed(
    readings: DataFrame,
    matrix: DataFrame,
    sites: DataFrame,
    files: DataFrame,
    output_dir: str,
) -> MergedFeed:
    """Write ``matrix`` with valid readings merged in, partitioned by year, and rejected readings to ``quarantine``."""
    validated = feed.with_rejection_reason(readings, sites, files)
    merged_matrix = feed.merge_samples(
        matrix, validated.filter("reason IS NULL"), files
    )
    outputs = run_concurrently(
        readings.sparkSession,
        lambda: write_dataset(merged_matrix, join(output_dir, "matrix"), "year"),
        lambda: write_dataset(
            validated.filter("reason IS NOT NULL"), join(output_dir, "quarantine")
        ),
    )
    return MergedFeed(*outputs)
