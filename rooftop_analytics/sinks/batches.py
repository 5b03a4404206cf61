"""A plain Parquet streaming sink with exactly-once appends."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.sinks.parquet import NULL_PARTITION


class BatchDataset:
    """A dataset partitioned as ``batch=<id>/year=<year>``, readable by any Parquet reader at any time.

    Each batch is written to a hidden staging directory and then renamed, so commits are atomic and a
    replay can detect a committed batch. This requires a file system with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.schema = spark, schema
        self._folder = filesystem.Folder(spark, path)

    def has_applied(self, batch_id: int) -> bool:
        return self._folder.exists(f"batch={batch_id}")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        if not self.has_applied(batch_id):
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            schemas.conform_to_schema(df, self.schema).write.partitionBy(
                "year"
            ).parquet(self._folder.below(staging_dir).path)
            self._folder.rename(staging_dir, f"batch={batch_id}")

    def read(
        self, years: Iterable[int | None] | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Read the dataset, optionally filtered by ``years`` and ``batch_id``."""
        year_values = (
            ["*"]
            if years is None
            else [NULL_PARTITION if year is None else str(year) for year in years]
        )
        pattern = f"batch={'*' if batch_id is None else batch_id}/year={{{','.join(year_values)}}}"
        if not (year_values and self._folder.names(pattern)):
            return schemas.create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._folder.path
        )
        partition_glob = filesystem.join(
            filesystem.escape_glob(self._folder.path), pattern
        )
        return reader.parquet(partition_glob).select(*self.schema.names)
