"""Incrementally update the current roof planes and their estimates as deliveries arrive."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros
from pyspark.sql.types import IntegerType, LongType, StructType

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import deliveries, irradiance, outlines, potential
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.sinks.versioned import VersionedTable, id_bucket
from rooftop_analytics.workspace import checkpoint_with_metrics

GIDS_PER_BUCKET = 2**17


class PlaneStore:
    """A stored table with the current version of each plane."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = schemas.ROOFTOP_PLANES_SCHEMA,
    ):
        self._columns = schema.names
        self.table = VersionedTable(
            spark, path, schemas.add_fields(schema, bucket=IntegerType()), "bucket"
        )

    def merge(self, delivered_planes: DataFrame, progress: int | None = None) -> None:
        """Upsert planes by ``gid``, keeping the latest version of each. The merge is idempotent."""
        latest = deliveries.get_current_planes(delivered_planes.select(*self._columns))
        latest = latest.withColumn("bucket", id_bucket("gid", GIDS_PER_BUCKET))
        self.table.merge(
            latest,
            ["gid"],
            lambda old, new: deliveries.get_current_planes(old.union(new)),
            progress,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")


class IncrementalZipEstimates:
    """Per-ZIP estimates over the current planes, recomputed only for the groups that change.

    Each update makes two commits: first the planes, with their delivery-time high watermark, then the
    estimates, with the version of the planes table they reflect. If an update is interrupted at any
    point, the next one completes the remaining work.

    Only deliveries trigger updates. If the irradiance or gazetteer changes, rebuild in a new directory.
    """

    def __init__(
        self,
        path: str,
        zip_points: DataFrame,
        annual_ghi: DataFrame,
        precision: int = DEFAULT_PRECISION,
    ):
        spark = zip_points.sparkSession
        # These two columns are only the final tie-breakers between plane versions and do not affect estimates.
        planes_schema = schemas.drop_fields(
            schemas.ROOFTOP_PLANES_SCHEMA, outlines.OUTLINE_COLUMN, "folder"
        )
        self.planes = PlaneStore(spark, filesystem.join(path, "planes"), planes_schema)
        estimates_schema = schemas.add_fields(
            schemas.ZIP_ESTIMATES_SCHEMA, n_planes=LongType()
        )
        self.estimates = VersionedTable(
            spark, filesystem.join(path, "estimates"), estimates_schema
        )
        self._zip_points = zip_points
        self._precision = precision
        self._cell_years = checkpoint_with_metrics(
            irradiance.compute_cell_year_means(annual_ghi, precision)
        )

    def update(
        self, delivered_planes: DataFrame, before: datetime | None = None
    ) -> None:
        """Process rows delivered since the last update, with ``before`` as an optional exclusive cutoff."""
        self._merge_planes(delivered_planes, before)
        self._merge_estimates()

    def read(self) -> DataFrame:
        return self.estimates.read()

    def _merge_planes(
        self, delivered_planes: DataFrame, before: datetime | None
    ) -> None:
        if before is not None:
            delivered_planes = delivered_planes.filter(col("delivered_at") < before)
        if (watermark := self.planes.table.progress) is not None:
            delivered_planes = delivered_planes.filter(_delivered_since(watermark))
        new_watermark = delivered_planes.agg(
            unix_micros(F.max("delivered_at"))
        ).first()[0]
        if new_watermark is not None:
            self.planes.merge(delivered_planes, progress=new_watermark)

    def _merge_estimates(self) -> None:
        keys = potential.ZIP_GROUP_KEYS
        progress = {
            "planes_version": self.planes.table.version,
            "delivered": self.planes.table.progress,
        }
        if progress == self.estimates.progress:
            return
        affected = checkpoint_with_metrics(
            self._changed_planes().select(*keys).distinct(), years=collect_set("year")
        )
        year_filter = col("year").isin(affected.metrics["years"]) | col("year").isNull()
        group_planes = lookup_join(
            self.planes.read().filter(year_filter),
            affected,
            keys,
            "left_semi",
            null_safe=True,
        )
        # Add a placeholder row per affected group so that groups with no remaining planes still appear.
        totals = potential.compute_area_totals(
            group_planes.unionByName(affected.frame, allowMissingColumns=True)
        )
        totals = totals.withColumn("n_planes", col("n_planes") - 1)
        geocoded_totals = potential.with_zip_geohash(
            totals, self._zip_points, self._precision
        )
        new_estimates = potential.estimate_from_totals(
            geocoded_totals, self._cell_years.for_join(), keep=["n_planes"]
        )
        self.estimates.merge(
            new_estimates, keys, lambda _, new: new.filter("n_planes > 0"), progress
        )

    def _changed_planes(self) -> DataFrame:
        """Return the old and new versions of each plane with changes not yet reflected in the estimates."""
        last_progress = self.estimates.progress
        if not (last_progress and last_progress["planes_version"]):
            return self.planes.read()
        before, after = self.planes.table.rewritten_since(
            last_progress["planes_version"]
        )
        new = checkpoint_with_metrics(
            after.filter(_delivered_since(last_progress["delivered"]))
        )
        old = before.join(new.for_join(), "gid", "left_semi")
        versions = (
            old.union(new.frame)
            .groupBy("gid", *potential.ZIP_GROUP_KEYS, *potential.AREA_COLUMNS)
            .count()
        )
        return versions.filter("count = 1")


def _delivered_since(watermark_micros: int) -> Column:
    # The bound is inclusive because more rows may have arrived with the same timestamp.
    return col("delivered_at") >= timestamp_micros(lit(watermark_micros))
