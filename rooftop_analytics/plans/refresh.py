"""Idempotent, resumable scheduled job that ingests irradiance and computes estimates for a range of years."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import irradiance, potential
from rooftop_analytics.plans.ingest import (
    IrradianceSource,
    YearValidation,
    find_years_to_ingest,
)
from rooftop_analytics.sinks.parquet import write_years
from rooftop_analytics.sinks.versioned import CommitLog
from rooftop_analytics.sources.by_year import read_years
from rooftop_analytics.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)

YEARS_PER_STEP = 5


@dataclass(frozen=True)
class RefreshReport:
    """Summary of a refresh run.

    ``years_computed`` excludes years already completed by an interrupted attempt of the same run.
    ``stale_years`` could not be ingested this time, but still have estimates from an earlier run.
    """

    years_computed: list[int]
    years_not_ingested: list[int]
    stale_years: list[int]
    failure: YearValidation | None
    n_planes_outside_range: int


def refresh_years(
    source: IrradianceSource,
    planes: DataFrame,
    zip_points: DataFrame,
    first_year: int,
    last_year: int,
    irradiance_dir: str,
    estimates_dir: str,
    precision: int = DEFAULT_PRECISION,
    years_per_step: int = YEARS_PER_STEP,
) -> RefreshReport:
    """Overwrite the stored irradiance and estimates for the given years, leaving other years unchanged.

    Years are processed in batches: ingest, then estimate from the stored irradiance. A commit log tracks
    completed years and excludes a year while it is being rewritten. An interrupted run resumes from its
    first incomplete year. A smaller ``years_per_step`` loses less work on interruption; a larger one
    needs fewer Spark jobs. The planes are scanned once per run regardless of batch size.
    """
    if years_per_step < 1:
        raise ValueError(f"years_per_step must be at least 1, not {years_per_step}")
    spark = planes.sparkSession
    requested_years = range(first_year, last_year + 1)
    years, failure = find_years_to_ingest(source, requested_years)

    journal = _journal(spark, estimates_dir)
    last_entry = journal.entry()
    run = {"first_year": first_year, "last_year": last_year, "precision": precision}
    completed_years = set(last_entry.get("whole_years", []))
    pending_years = [
        year
        for year in years
        if last_entry.get("open_run") != run or year >= last_entry["next_year"]
    ]
    is_out_of_range = ~col("year").between(first_year, last_year).eqNullSafe(True)
    totals = checkpoint_with_metrics(
        potential.with_zip_geohash(
            potential.compute_area_totals(planes), zip_points, precision
        ),
        n_outside=zeroifnull(F.sum(when(is_out_of_range, col("n_planes")))),
    )
    for start in range(0, len(pending_years), years_per_step):
        batch = pending_years[start : start + years_per_step]
        journal.add(
            {
                "open_run": run,
                "next_year": batch[0],
                "whole_years": sorted(completed_years),
            }
        )
        write_years(
            source.annual(batch, irradiance.COORDINATE_COLUMNS),
            irradiance_dir,
            batch,
            "overwrite",
        )

        journal.add(
            {
                "open_run": run,
                "next_year": batch[0],
                "whole_years": sorted(completed_years.difference(batch)),
            }
        )
        annual_ghi = read_years(
            spark, irradiance_dir, schemas.ANNUAL_IRRADIANCE_SCHEMA, batch
        )
        estimates = potential.estimate_from_totals(
            totals.frame, irradiance.compute_cell_year_means(annual_ghi, precision)
        )
        write_years(estimates, estimates_dir, batch, "overwrite")
        completed_years.update(batch)
    journal.add({"whole_years": sorted(completed_years)})

    n_outside = totals.metrics["n_outside"]
    skipped = [year for year in requested_years if year not in years]
    report = RefreshReport(
        pending_years,
        skipped,
        sorted(completed_years.intersection(skipped)),
        failure,
        n_outside,
    )
    log.log(logging.WARNING if report.stale_years else logging.INFO, "%s", report)
    return report


def read_estimates(spark: SparkSession, estimates_dir: str) -> DataFrame:
    """Read the stored estimates for all fully written years."""
    years = _journal(spark, estimates_dir).entry().get("whole_years", [])
    return read_years(spark, estimates_dir, schemas.ZIP_ESTIMATES_SCHEMA, years)


def is_refresh_output(spark: SparkSession, estimates_dir: str) -> bool:
    """Return whether a refresh has written to this directory."""
    return "whole_years" in _journal(spark, estimates_dir).entry()


def _journal(spark: SparkSession, estimates_dir: str) -> CommitLog:
    return CommitLog(spark, filesystem.join(estimates_dir, "_journal"))
