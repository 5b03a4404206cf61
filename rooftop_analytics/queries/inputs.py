"""Input tables and intermediate results shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import irradiance, market, potential
from rooftop_analytics.plans.stored_estimates import read_zip_estimates
from rooftop_analytics.sources.by_year import read_irradiance_years
from rooftop_analytics.sources.tables import InputTables

_IRRADIANCE_TABLES = ("ghi_matrix", "sites", "irradiance_files")


class QueryInputs(InputTables):
    """Query inputs, optionally backed by precomputed results.

    Annual totals are read from ``irradiance_dir`` and per-ZIP estimates from ``estimates_dir``, if provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        irradiance_dir: str | None = None,
        estimates_dir: str | None = None,
    ):
        super().__init__(spark, data_dir)
        self._irradiance_dir = irradiance_dir
        self._estimates_dir = estimates_dir

    def sun(self) -> list[DataFrame]:
        """Read the irradiance matrix, sites and file headers."""
        return self.read_all(*_IRRADIANCE_TABLES)

    def annual(self) -> DataFrame:
        """Return each site's annual irradiance and coordinates."""
        if self._irradiance_dir:
            return read_irradiance_years(self.spark, self._irradiance_dir)
        return irradiance.compute_annual_irradiance(*self.sun())

    def roofs_and_sun(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the planes, gazetteer and annual irradiance: the first three arguments of each estimation method."""
        if self._irradiance_dir:
            return self.planes, self.zip_points, self.annual()
        planes, zip_points, *irradiance_tables = self.read_all(
            "rooftop_planes", "zip_points", *_IRRADIANCE_TABLES
        )
        return (
            planes,
            zip_points,
            irradiance.compute_annual_irradiance(*irradiance_tables),
        )

    def zip_estimates(self, precision: int = DEFAULT_PRECISION) -> DataFrame:
        if self._estimates_dir:
            return read_zip_estimates(self.spark, self._estimates_dir)
        return potential.zip_potential(*self.roofs_and_sun(), precision)

    def latest_market(self) -> DataFrame:
        return market.latest_survey_market(*self.roofs_and_sun())
