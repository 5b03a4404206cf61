"""Propagate late-arriving irradiance corrections to stored totals and estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.types import DoubleType, LongType

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.functions.energy import solar_energy
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import feed, irradiance, potential
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.sinks.batches import BatchDataset
from rooftop_analytics.sinks.versioned import VersionedTable
from rooftop_analytics.workspace import checkpoint, checkpoint_with_metrics

RESTATEMENT_LOG_SCHEMA = schemas.schema_of(
    **{
        name: schemas.ZIP_ESTIMATES_SCHEMA[name].dataType
        for name in (*potential.ZIP_GROUP_KEYS, "geohash")
    },
    **dict.fromkeys(("n_sites", "n_samples"), LongType()),
    **dict.fromkeys(
        ("old_avg_ghi", "new_avg_ghi", "old_power", "new_power"), DoubleType()
    ),
)


class RestatedEstimates:
    """Stored annual ``totals`` and per-ZIP ``estimates``, with an audit ``log`` of corrections.

    A restatement never reads the roof planes and rewrites only the years affected by the feed.
    It is idempotent and safe to retry after an interruption.
    """

    def __init__(
        self, spark: SparkSession, path: str, precision: int = DEFAULT_PRECISION
    ):
        self.totals = VersionedTable(
            spark, filesystem.join(path, "totals"), schemas.SITE_TOTALS_SCHEMA
        )
        self.estimates = VersionedTable(
            spark, filesystem.join(path, "estimates"), schemas.ZIP_ESTIMATES_SCHEMA
        )
        self.log = BatchDataset(
            spark, filesystem.join(path, "log"), RESTATEMENT_LOG_SCHEMA
        )
        self._precision = precision

    def load(
        self,
        planes: DataFrame,
        zip_points: DataFrame,
        matrix: DataFrame,
        sites: DataFrame,
        files: DataFrame,
    ) -> None:
        """Write the initial totals and estimates, skipping any table that is already loaded."""
        if not self.totals.version:
            self.totals.append(
                irradiance.compute_annual_irradiance(
                    matrix, sites, files, sites.columns
                )
            )
        if not self.estimates.version:
            self.estimates.append(
                potential.zip_potential(
                    planes, zip_points, self.totals.read(), self._precision
                )
            )

    def restate(
        self, readings: DataFrame, matrix: DataFrame, sites: DataFrame, files: DataFrame
    ) -> DataFrame:
        """Update both tables from ``matrix`` as corrected by ``readings``, which must be the full feed to date.

        Returns this run's audit log: one row per estimate whose cell has a site with an accepted reading in
        that year, with the number of such sites and samples, and the old and new irradiance and energy.
        """
        accepted_readings = feed.with_rejection_reason(readings, sites, files).filter(
            "reason IS NULL"
        )
        merged_matrix = feed.merge_samples(matrix, accepted_readings, files)
        corrected = checkpoint_with_metrics(
            merged_matrix.filter("n_applied > 0"), years=collect_set("year")
        )
        annual_ghi = irradiance.compute_annual_irradiance(
            corrected.frame, sites, files, sites.columns
        )
        self.totals.merge(annual_ghi, ["site_id", "year"])

        partitions = [f"year={year}" for year in corrected.metrics["years"]]
        join_keys = ["geohash", "year"]
        cell_year_means = irradiance.compute_cell_year_means(
            self.totals.read(partitions), self._precision
        )
        affected_cells = (
            corrected.frame.join(
                irradiance.assign_site_cells(sites, self._precision), "site_id"
            )
            .groupBy(*join_keys)
            .agg(count("*").alias("n_sites"), F.sum("n_applied").alias("n_samples"))
            .join(
                cell_year_means.select(*join_keys, col("avg_ghi").alias("new_avg_ghi")),
                join_keys,
                "left",
            )
        )
        changes = checkpoint(
            lookup_join(
                self.estimates.read(partitions), affected_cells, join_keys, "inner"
            )
            .withColumnsRenamed({"avg_ghi": "old_avg_ghi", "solar_power": "old_power"})
            .withColumn(
                "new_power", solar_energy("tot_developable_area", "new_avg_ghi")
            )
        )
        # Write the log first, keyed by the superseded version, so an interruption cannot lose the old values.
        superseded_version = self.estimates.version
        self.log.append(changes, superseded_version)
        restated = changes.withColumnsRenamed(
            {"new_avg_ghi": "avg_ghi", "new_power": "solar_power"}
        )
        self.estimates.merge(restated, potential.ZIP_GROUP_KEYS)
        return self.log.read(batch_id=superseded_version)
