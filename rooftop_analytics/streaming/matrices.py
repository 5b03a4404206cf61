"""Streaming ingestion of irradiance matrix files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import irradiance
from rooftop_analytics.sinks.batches import BatchDataset
from rooftop_analytics.sinks.versioned import VersionedTable
from rooftop_analytics.streaming.job import StreamJob, table_path
from rooftop_analytics.workspace import checkpoint

CELL_MEANS_SCHEMA = schemas.schema_of(
    geohash=StringType(), year=IntegerType(), n_sites=LongType(), avg_ghi=DoubleType()
)


class IrradianceIngest(StreamJob):
    """Appends each incoming matrix column's total to ``site_totals`` and incrementally updates the cell means."""

    def __init__(
        self,
        path: str,
        sites: DataFrame,
        files: DataFrame,
        precision: int = DEFAULT_PRECISION,
    ):
        spark = sites.sparkSession
        super().__init__(
            path, VersionedTable(spark, table_path(path), CELL_MEANS_SCHEMA)
        )
        self.site_totals = BatchDataset(
            spark, filesystem.join(path, "site_totals"), schemas.SITE_TOTALS_SCHEMA
        )
        self._sites = sites
        self._files = files
        self._precision = precision

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        annual = checkpoint(
            irradiance.compute_annual_irradiance(
                batch, self._sites, self._files, self._sites.columns
            )
        )
        self.site_totals.append(annual, batch_id)
        cell_means = irradiance.compute_cell_year_means(annual, self._precision)
        self.table.merge(cell_means, ["geohash", "year"], _merge_cell_means, batch_id)


def _merge_cell_means(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy("geohash", "year")
        .agg(
            F.sum("n_sites").alias("n_sites"),
            expr("sum(avg_ghi * n_sites) / sum(n_sites) AS avg_ghi"),
        )
    )
