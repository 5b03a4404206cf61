"""Streaming jobs that update solar estimates as roof deliveries arrive.

Irradiance is aggregated to cell means once at job initialization, rather than for every batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    isnull,
    lit,
    lpad,
    unhex,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from rooftop_analytics import schemas
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import geocoding, irradiance, potential
from rooftop_analytics.sinks.batches import BatchDataset
from rooftop_analytics.sinks.versioned import VersionedTable
from rooftop_analytics.streaming.job import StreamJob, table_path
from rooftop_analytics.workspace import checkpoint, checkpoint_with_metrics

PLANE_ESTIMATES_SCHEMA = schemas.schema_of(
    gid=LongType(),
    year=IntegerType(),
    delivered_at=TimestampType(),
    geohash=StringType(),
    dev_area=DoubleType(),
    avg_ghi=DoubleType(),
    solar_power=DoubleType(),
)


class ZipEstimates(StreamJob):
    """Maintains per-ZIP estimates over all rows delivered so far, using a streaming aggregation."""

    output_mode = "update"

    def __init__(
        self,
        path: str,
        zip_points: DataFrame,
        annual: DataFrame,
        precision: int = DEFAULT_PRECISION,
    ):
        super().__init__(
            path,
            VersionedTable(
                zip_points.sparkSession, table_path(path), schemas.ZIP_ESTIMATES_SCHEMA
            ),
        )
        self._zip_points = zip_points
        self._precision = precision
        self._cell_years = checkpoint_with_metrics(
            irradiance.compute_cell_year_means(annual, precision)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return potential.compute_area_totals(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = potential.with_zip_geohash(batch, self._zip_points, self._precision)
        estimates = potential.estimate_from_totals(totals, self._cell_years.for_join())
        self.table.merge(estimates, potential.ZIP_GROUP_KEYS, progress=batch_id)


class PlaneEstimates(StreamJob):
    """Writes one estimate per distinct delivery, dropping duplicates no matter how late they arrive.

    Each output row stores a hash of its input row, so the output also serves as the deduplication state.
    Duplicates share the same year and delivery time, which prunes the lookup to a few files.
    """

    def __init__(
        self,
        path: str,
        zip_points: DataFrame,
        annual: DataFrame,
        precision: int = DEFAULT_PRECISION,
    ):
        table_schema = schemas.add_fields(
            PLANE_ESTIMATES_SCHEMA, delivered_micros=LongType(), digest=BinaryType()
        )
        super().__init__(
            path, BatchDataset(zip_points.sparkSession, table_path(path), table_schema)
        )
        self._zip_points = zip_points
        self._precision = precision
        self._cell_years = checkpoint(
            irradiance.compute_cell_year_means(annual, precision)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Store the time as a long to get Parquet min/max statistics, which Spark's default timestamp type lacks.
        return stream.withColumns(
            {
                "delivered_micros": unix_micros("delivered_at"),
                "digest": _row_hash(stream),
            }
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        geocoded = geocoding.geometries_to_cells(
            batch, self._zip_points, self._precision
        )
        estimates = potential.with_plane_energy(
            potential.with_cell_irradiance(geocoded, self._cell_years)
        )
        incoming = checkpoint_with_metrics(
            estimates.select(*self.table.schema.names).distinct(),
            years=collect_set("year"),
            span=array(F.min("delivered_micros"), F.max("delivered_micros")),
        )
        existing = self.table.read([*incoming.metrics["years"], None])
        existing = existing.filter(
            col("delivered_micros").between(*incoming.metrics["span"])
        )
        self.table.append(
            incoming.frame.join(existing, "digest", "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*PLANE_ESTIMATES_SCHEMA.names)


def _row_hash(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns. Spark's hash skips nulls, so per-column null flags are included."""
    values = [*df.columns, *(isnull(name) for name in df.columns)]
    return concat(
        *(unhex(lpad(F.hex(xxhash64(lit(seed), *values)), 16, "0")) for seed in (1, 2))
    )
