"""Versioned Parquet tables with atomic commits.

An in-place overwrite loses rows if the job fails midway, and cannot read from the folder it is
writing. Instead, each change is written to a new folder and becomes visible once a commit log entry
references it. The same entry records input progress, so data and progress are always consistent.

The commit log is the source of truth for which folders are current. They live in a hidden directory,
so a plain Parquet reader fails on the table instead of returning a mix of stale and current rows.

Concurrent writers are not supported. Old data is never deleted: see ``VersionedTable.stale_folders``.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat, expr, lit
from pyspark.sql.types import StructType

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.operators.joins import join_on
from rooftop_analytics.sinks.parquet import NULL_PARTITION
from rooftop_analytics.workspace import checkpoint_with_metrics


class CommitLog:
    """A folder of atomically written JSON entries, numbered sequentially from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = filesystem.Folder(spark, path)
        self._known = 0

    def last_number(self) -> int:
        """Return the latest entry number, using exponential search to stay fast as the log grows."""
        stride = 1
        while stride:
            if self._folder.exists(self._name(self._known + stride)):
                self._known += stride
                stride *= 2
            else:
                stride //= 2
        return self._known

    def entry(self, number: int | None = None) -> dict[str, Any]:
        """Return an entry (the latest by default), or an empty dict before the first commit."""
        number = self.last_number() if number is None else number
        return json.loads(self._folder.read_text(self._name(number))) if number else {}

    def add(self, entry: dict[str, Any], after: int | None = None) -> None:
        """Append an entry. If ``after`` is given, raise if another entry was committed since that number."""
        after = self.last_number() if after is None else after
        self._folder.create_text(self._name(after + 1), json.dumps(entry))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"


def id_bucket(id_column: str, ids_per_bucket: int, n_buckets: int = 4096) -> Column:
    """Bucket ids by range. Nearby ids arrive together, so colocating them limits partition rewrites."""
    return expr(f"int(pmod({id_column} DIV {ids_per_bucket}, {n_buckets}))")


class VersionedTable:
    """A versioned Parquet table, partitioned by a single integer column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str = "year",
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._folder = filesystem.Folder(spark, path).below("_versions")
        self._journal = CommitLog(spark, filesystem.join(path, "_journal"))

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._journal.last_number()

    @property
    def progress(self) -> Any:
        """The last input progress recorded by the writer, or None if there is none yet."""
        return self._journal.entry().get("progress")

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a batch is already committed. Assumes ``progress`` is a streaming batch id."""
        return self.progress is not None and self.progress >= batch_id

    def folders(self, version: int | None = None) -> list[str]:
        """List the ``commit=<id>/<partition>`` folders of a version (the current one by default)."""
        return self._journal.entry(version).get("folders", [])

    def stale_folders(self) -> list[str]:
        """List the non-current folders in ``_versions``. They are safe to delete while no job is running."""
        all_folders = (
            f"{commit}/{partition}"
            for commit in self._folder.names("commit=*")
            for partition in self._folder.below(commit).names(f"{self.partition_by}=*")
        )
        return sorted(set(all_folders).difference(self.folders()))

    def partitions_in(self) -> Column:
        """Return an aggregate expression that collects distinct partition names to pass to ``read``."""
        value = coalesce(col(self.partition_by).cast("string"), lit(NULL_PARTITION))
        return collect_set(concat(lit(f"{self.partition_by}="), value))

    def read(
        self, partitions: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to partitions such as ``year=2005`` or as of an earlier version."""
        folders = self.folders(version)
        if partitions is not None:
            requested_partitions = set(partitions)
            folders = [
                folder
                for folder in folders
                if _get_partition_name(folder) in requested_partitions
            ]
        return self._read_folders(folders)

    def rewritten_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the folders removed since ``version`` and the rows of the folders added."""
        old_folders = set(self.folders(version))
        current_folders = set(self.folders())
        return self._read_folders(old_folders - current_folders), self._read_folders(
            current_folders - old_folders
        )

    def append(self, df: DataFrame, progress: Any = None) -> None:
        self._commit(self.version, df, [], progress)

    def merge(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        resolve: Callable[
            [DataFrame, DataFrame], DataFrame
        ] = lambda existing, updates: updates,
        progress: Any = None,
    ) -> None:
        """Upsert ``updates`` into the table, matching on ``keys`` with null-safe equality.

        Matched rows are replaced by ``resolve(matched, updates)``, which returns ``updates`` by default.
        A key must always map to the same partition; only the partitions in ``updates`` are rewritten.
        """
        version = self.version
        if not self.folders(version):
            initial_df = resolve(self.read(version=version), updates)
            self._commit(
                version, initial_df.hint("rebalance", self.partition_by), [], progress
            )
            return

        checkpointed = checkpoint_with_metrics(updates, partitions=self.partitions_in())
        partitions = checkpointed.metrics["partitions"]
        existing = self.read(partitions, version)
        update_keys = checkpointed.for_join().select(*keys)
        unchanged, matched = (
            join_on(existing, update_keys, keys, how, True)
            for how in ("left_anti", "left_semi")
        )
        resolved = resolve(matched, checkpointed.frame).select(*self.schema.names)
        # A broadcast join keeps the unchanged rows grouped by partition, so they need no shuffle.
        if checkpointed.fits_broadcast:
            merged = unchanged.union(resolved.hint("rebalance", self.partition_by))
        else:
            merged = unchanged.union(resolved).hint("rebalance", self.partition_by)
        self._commit(version, merged, partitions, progress)

    def compact(self, max_folders: int = 1) -> None:
        """Compact partitions that appends have fragmented across more than ``max_folders`` folders."""
        version = self.version
        partitions = [_get_partition_name(folder) for folder in self.folders(version)]
        fragmented = [
            name for name in set(partitions) if partitions.count(name) > max_folders
        ]
        if fragmented:
            self._commit(version, self.read(fragmented, version), fragmented, None)

    def _commit(
        self, version: int, df: DataFrame, replaced: Sequence[str], progress: Any
    ) -> None:
        commit_name = f"commit={version + 1:06d}-{uuid.uuid4().hex[:12]}"
        commit_folder = self._folder.below(commit_name)
        schemas.conform_to_schema(df, self.schema).write.partitionBy(
            self.partition_by
        ).parquet(commit_folder.path)
        previous_entry = self._journal.entry(version)
        folders = [
            path
            for path in previous_entry.get("folders", [])
            if _get_partition_name(path) not in replaced
        ]
        folders += [
            f"{commit_name}/{partition}"
            for partition in commit_folder.names(f"{self.partition_by}=*")
        ]
        progress = previous_entry.get("progress") if progress is None else progress
        self._journal.add({"progress": progress, "folders": folders}, after=version)

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        root = self._folder.path
        paths = [
            filesystem.join(filesystem.escape_glob(root), folder)
            for folder in sorted(folders)
        ]
        if not paths:
            return schemas.create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*paths).select(*self.schema.names)


def _get_partition_name(folder: str) -> str:
    return folder.rpartition("/")[2]
