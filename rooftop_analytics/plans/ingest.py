"""Validate the yearly irradiance matrices, aggregate them to annual totals and write the totals by year."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rooftop_analytics import filesystem
from rooftop_analytics.operators import irradiance
from rooftop_analytics.sinks.parquet import write_years
from rooftop_analytics.sources import site_matrix
from rooftop_analytics.sources.by_year import read_years

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class YearValidation:
    """Result of validating one year's matrix metadata, before any samples are read."""

    year: int
    n_sites: int
    n_columns: int
    has_scale_factor: bool

    @property
    def passed(self) -> bool:
        return self.has_scale_factor and self.n_sites == self.n_columns

    def __str__(self) -> str:
        suffix = "" if self.has_scale_factor else ", and no positive scale factor"
        return f"{self.year} has {self.n_sites} sites and {self.n_columns} matrix columns{suffix}"


class IrradianceSource(Protocol):
    def check(self, years: range) -> list[YearValidation]:
        """Return one validation result per year, in order."""

    def annual(self, years: Sequence[int], fields: Sequence[str]) -> DataFrame:
        """Return each site's metadata ``fields``, ``ghi`` and ``year``. ``years`` must have passed validation."""


@dataclass(frozen=True)
class TableIrradianceSource:
    """Irradiance source backed by tables, with one matrix row per site and year."""

    matrix: DataFrame
    sites: DataFrame
    files: DataFrame

    def check(self, years: range) -> list[YearValidation]:
        columns = self.matrix.selectExpr(
            "year", "1 AS n_columns", "false AS has_factor"
        )
        headers = irradiance.get_valid_headers(self.files).selectExpr(
            "year", "0", "true"
        )
        by_year = (
            columns.union(headers).filter(col("year").isin(list(years))).groupBy("year")
        )
        year_stats = {
            year: stats
            for year, *stats in by_year.agg(
                F.sum("n_columns"), F.max("has_factor")
            ).collect()
        }
        n_sites = self.sites.count()
        return [
            YearValidation(year, n_sites, *year_stats.get(year, (0, False)))
            for year in years
        ]

    def annual(self, years: Sequence[int], fields: Sequence[str]) -> DataFrame:
        matrix = self.matrix.filter(col("year").isin(list(years)))
        return irradiance.compute_annual_irradiance(
            matrix, self.sites, self.files, fields
        ).select(*fields, "ghi", "year")


@dataclass(frozen=True)
class FileIrradianceSource:
    """Irradiance source backed by binary matrix files; see ``sources.site_matrix``."""

    spark: SparkSession
    root: str
    dataset_names: dict[str, str] = field(default_factory=dict)

    def check(self, years: range) -> list[YearValidation]:
        year_parts = site_matrix.find_parts(
            filesystem.Folder(self.spark, self.root).uri, years, **self.dataset_names
        )
        validations = []
        for year in years:
            n_sites, n_columns, scale_factors = zip(
                (0, 0, 0), *(part.sizes() for part in year_parts.get(year, []))
            )
            validations.append(
                YearValidation(
                    year, sum(n_sites), sum(n_columns), scale_factors[-1] > 0
                )
            )
        return validations

    def annual(self, years: Sequence[int], fields: Sequence[str]) -> DataFrame:
        totals = site_matrix.read_site_matrices(
            self.spark, self.root, years, fields, **self.dataset_names
        )
        return totals.select(*fields, "ghi", "year")


@dataclass(frozen=True)
class IngestReport:
    """The ingested years, the validation failure that ended the run (if any), and those years' stored rows."""

    years: list[int]
    failure: YearValidation | None
    stored: DataFrame


def find_years_to_ingest(
    source: IrradianceSource, years: range
) -> tuple[list[int], YearValidation | None]:
    """Return the years before the first validation failure, and that failure (``None`` if all years pass)."""
    valid_years = []
    for validation in source.check(years):
        if not validation.passed:
            log.warning("ingest ends before %s: %s", validation.year, validation)
            return valid_years, validation
        valid_years.append(validation.year)
    return valid_years, None


def ingest_years(
    source: IrradianceSource,
    first_year: int,
    last_year: int,
    output_dir: str,
    fields: Sequence[str] = irradiance.COORDINATE_COLUMNS,
    mode: str = "errorifexists",
) -> IngestReport:
    """Write each site's annual total to one Parquet dataset per year, using a single Spark job for all years.

    Ingestion stops at the first year that fails validation. The failure is reported rather than raised,
    and earlier years are still written.
    """
    years, failure = find_years_to_ingest(source, range(first_year, last_year + 1))
    annual_ghi = source.annual(years, fields)
    write_years(annual_ghi, output_dir, years, mode)
    return IngestReport(
        years,
        failure,
        read_years(annual_ghi.sparkSession, output_dir, annual_ghi.schema, years),
    )
