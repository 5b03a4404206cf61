"""Streaming aggregations over the live sample feed that handle duplicates, corrections and late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lead,
    lit,
    pmod,
    struct,
    trunc,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.functions import series
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import irradiance
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.sinks.versioned import VersionedTable, id_bucket
from rooftop_analytics.streaming.job import StreamJob, table_path
from rooftop_analytics.workspace import checkpoint, checkpoint_with_metrics

SITES_PER_BUCKET = 2**14
MAX_FOLDERS_PER_BUCKET = 64

_LONG, _INSTANT = LongType(), TimestampType()
_MICROS_PER_HOUR = 3_600_000_000


class _UpsertAggregateJob(StreamJob):
    """Maintains per-group counts and sums over the latest received version of each sample.

    A sample is a ``value`` for a ``site_id`` at a ``moment``. The ``ledger`` table is a changelog of every
    version that was once the latest, and totals are updated by the delta between a new version and the
    one it supersedes. A batch therefore shuffles only its own samples, not their history. Values are
    exact decimals, so the totals are identical regardless of batch boundaries.

    The totals and the ledger are both partitioned by a ``bucket`` of groups. A batch reads and rewrites
    only the buckets it has samples for, so its cost does not grow with the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group: dict[str, DataType],
        value: DecimalType,
    ):
        group = group | {"bucket": IntegerType()}
        total_type = DecimalType(38, value.scale)
        totals_schema = schemas.schema_of(
            **group, n_samples=_LONG, total=total_type, last_moment=_LONG
        )
        super().__init__(
            path, VersionedTable(spark, table_path(path), totals_schema, "bucket")
        )
        sample_keys = group | {"site_id": _LONG, "moment": _LONG}
        ledger_schema = schemas.schema_of(
            **sample_keys, received_at=_INSTANT, value=value
        )
        self.ledger = VersionedTable(
            spark, filesystem.join(path, "ledger"), ledger_schema, "bucket"
        )
        self._group = list(group)
        self._sample = list(sample_keys)

    def is_applied(self, batch_id: int) -> bool:
        return self.ledger.has_applied(batch_id)

    def add_samples(self, samples: DataFrame, batch_id: int) -> None:
        latest = F.max(struct("received_at", "value"))
        incoming = checkpoint_with_metrics(
            schemas.conform_to_schema(samples, self.ledger.schema)
            .groupBy(*self._sample)
            .agg(latest.alias("new")),
            buckets=self.ledger.partitions_in(),
        )
        existing = (
            self.ledger.read(incoming.metrics["buckets"])
            .join(incoming.for_join(), self._sample, "left_semi")
            .groupBy(*self._sample)
            .agg(latest.alias("old"))
        )
        updates = checkpoint(
            incoming.frame.join(existing, self._sample, "left").filter(
                "old IS NULL OR new > old"
            )
        )
        # Commit the totals first: until the ledger is written, a replay computes the same updates.
        if not self.table.has_applied(batch_id):
            signed_values = updates.selectExpr(
                "*", "stack(2, 1, new.value, -1, -old.value) AS (sign, total)"
            )
            deltas = signed_values.selectExpr(
                "*", "nvl2(total, sign, 0) AS n_samples", "moment AS last_moment"
            )
            self.table.merge(
                self._added_up(deltas),
                self._group,
                lambda left, right: self._added_up(left.union(right)),
                batch_id,
            )
        self.ledger.append(
            updates.select(*self._sample, "new.*").hint("rebalance", "bucket"), batch_id
        )
        self.ledger.compact(MAX_FOLDERS_PER_BUCKET)

    def _added_up(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(*self._group).agg(
            F.sum("n_samples").alias("n_samples"),
            F.sum("total").alias("total"),
            F.max("last_moment").alias("last_moment"),
        )


class SiteTotals(_UpsertAggregateJob):
    """Maintains year-to-date irradiance per site. A correction replaces a sample, and a null deletes it."""

    def __init__(self, path: str, files: DataFrame):
        group = {"site_id": _LONG, "year": IntegerType()}
        super().__init__(files.sparkSession, path, group, DecimalType(19, 0))
        self._files = files

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        bucket = pmod("year", lit(10_000)) * 10_000 + id_bucket(
            "site_id", SITES_PER_BUCKET
        )
        samples = batch.withColumnsRenamed({"step": "moment", "ghi_raw": "value"})
        self.add_samples(samples.withColumn("bucket", bucket), batch_id)

    def read(self) -> DataFrame:
        """Return scaled totals. Scaling happens on read, so a year appears as soon as its header is available."""
        return irradiance.with_scale_factor(self.table.read(), self._files).selectExpr(
            "site_id",
            "year",
            "n_samples",
            "int(last_moment) AS last_step",
            "if(n_samples > 0, double(total) / psm_scale_factor, NULL) AS ghi",
        )


class CellWeeks(_UpsertAggregateJob):
    """Averages the plausible daily samples per grid cell and week. Weeks start on Monday at 00:00 UTC."""

    def __init__(
        self,
        path: str,
        sites: DataFrame,
        files: DataFrame,
        precision: int = DEFAULT_PRECISION,
    ):
        group = {"geohash": StringType(), "week_start": DateType()}
        super().__init__(sites.sparkSession, path, group, DecimalType(18, 13))
        self._site_cells = checkpoint_with_metrics(
            irradiance.assign_site_cells(sites, precision)
        )
        self._files = files

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = (
            irradiance.with_scale_factor(batch, self._files)
            .withColumn("value", col("ghi_raw") / col("psm_scale_factor"))
            .filter(series.is_plausible("value"))
        )
        # Derive the date from epoch days so it does not depend on the session time zone.
        utc_date = expr(
            "date_from_unix_date(int(floor(unix_seconds(observed_at) / 86400)))"
        )
        monday = trunc(utc_date, "week")
        time_cols = {
            "week_start": monday,
            "bucket": unix_date(monday),
            "moment": unix_micros("observed_at"),
        }
        self.add_samples(
            lookup_join(valid_df, self._site_cells, ["site_id"], "inner").withColumns(
                time_cols
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        mean_expr = "double(total) / n_samples AS avg_daily_ghi"
        return self.table.read().selectExpr(
            "geohash", "week_start", "n_samples", mean_expr
        )


class FeedGaps(StreamJob):
    """Detects gaps longer than ``max_hours`` in which a site sent no data.

    The table stores one row per activity session, with the gap that follows it. No other history is
    needed: a late row falls within a session, extends one, merges two or starts a new one.
    """

    def __init__(self, spark: SparkSession, path: str, max_hours: int = 48):
        sessions_schema = schemas.schema_of(
            site_id=_LONG,
            active_from=_INSTANT,
            silent_from=_INSTANT,
            silent_until=_INSTANT,
            bucket=IntegerType(),
        )
        super().__init__(
            path, VersionedTable(spark, table_path(path), sessions_schema, "bucket")
        )
        self._max_micros = max_hours * _MICROS_PER_HOUR

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A tumbling window of max_hours cannot contain a gap, so only its first and last arrivals are needed.
        window_id = floor(unix_micros("received_at") / self._max_micros)
        sessions = (
            batch.groupBy("site_id", window_id)
            .agg(
                F.min("received_at").alias("active_from"),
                F.max("received_at").alias("silent_from"),
            )
            .select(
                "site_id",
                "active_from",
                "silent_from",
                id_bucket("site_id", SITES_PER_BUCKET).alias("bucket"),
            )
        )
        self.table.merge(sessions, ["site_id"], self._joined_spells, batch_id)

    def read(self) -> DataFrame:
        hours_expr = f"(unix_micros(silent_until) - unix_micros(silent_from)) / {_MICROS_PER_HOUR} AS hours"
        gaps = self.table.read().filter("silent_until IS NOT NULL")
        return gaps.selectExpr("site_id", "silent_from", "silent_until", hours_expr)

    def _joined_spells(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        site_window = Window.partitionBy("site_id").orderBy("active_from")
        previous_end = F.max("silent_from").over(
            site_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        follows_gap = (
            unix_micros("active_from") - unix_micros(previous_end) > self._max_micros
        )
        return (
            existing.drop("silent_until")
            .unionByName(incoming)
            .withColumn("follows_gap", follows_gap)
            .withColumn("spell", count_if("follows_gap").over(site_window))
            .groupBy("site_id", "bucket", "spell")
            .agg(
                F.min("active_from").alias("active_from"),
                F.max("silent_from").alias("silent_from"),
            )
            .withColumn("silent_until", lead("active_from").over(site_window))
        )
