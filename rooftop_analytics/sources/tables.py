"""Parquet input readers with schema validation."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.workspace import run_concurrently

# Limit the files per micro-batch, so little work is lost if a stream stops while processing a backlog.
FILES_PER_BATCH = 5000
_FOOTERS_PER_TASK = 200

TABLE_SCHEMAS = {
    "rooftop_planes": schemas.ROOFTOP_PLANES_SCHEMA,
    "sites": schemas.SITES_SCHEMA,
    "ghi_matrix": schemas.GHI_MATRIX_SCHEMA,
    "readings": schemas.READINGS_SCHEMA,
    "irradiance_files": schemas.IRRADIANCE_FILES_SCHEMA,
    "zip_points": schemas.ZIP_POINTS_SCHEMA,
    "zip_directory": schemas.ZIP_DIRECTORY_SCHEMA,
    "zip_boundaries": schemas.ZIP_BOUNDARIES_SCHEMA,
}


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read files, folders or globs and conform them to ``schema``, raising if a column is missing.

    Passing the schema to the reader instead would silently fill missing columns with nulls.
    """
    return schemas.conform_to_schema(
        spark.read.parquet(*map(str, paths)), schema, label=str(paths[0])
    )


def require_in_every_file(
    df: DataFrame, columns: Sequence[str], footers_per_task: int = _FOOTERS_PER_TASK
) -> None:
    """Raise if any input file of a Parquet scan is missing one of ``columns``.

    Spark infers the schema from one file and returns null for columns missing from the others, so every
    footer is checked, on executors if there are many. Files that fail the Arrow check, or that Arrow
    cannot read, are rechecked with Spark.
    """
    spark = df.sparkSession
    uris = sorted(map(unquote, df.inputFiles()))

    def get_required(uri: str) -> list[str]:
        return [name.lower() for name in columns if f"/{name}=" not in uri]

    def needs_recheck(uri: str) -> bool:
        try:
            fs, path = filesystem.open_filesystem(uri)
            return not {
                name.lower() for name in pq.read_schema(path, filesystem=fs).names
            } >= set(get_required(uri))
        except (OSError, pa.ArrowException):
            return True

    def find_files_to_recheck(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter([needs_recheck(uri) for uri in batch["uri"].to_pylist()])

    if len(uris) <= footers_per_task:
        recheck_uris = filter(needs_recheck, uris)
    else:
        uris_df = spark.createDataFrame(pa.table({"uri": uris})).repartition(
            math.ceil(len(uris) / footers_per_task)
        )
        recheck_uris = sorted(
            row.uri
            for row in uris_df.mapInArrow(
                find_files_to_recheck, uris_df.schema
            ).collect()
        )
    for uri in recheck_uris:
        schemas.require_columns(
            spark.read.parquet(filesystem.escape_glob(uri)).columns,
            get_required(uri),
            uri,
        )


def stream_parquet(
    spark: SparkSession,
    schema: StructType,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving files in a folder."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if filesystem.Folder(spark, path).is_file():
        # The file source treats a plain path as a folder, so use a glob to match a single file.
        parent, slash, name = filesystem.escape_glob(path).rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(str(path)).select(*schema.names)


class InputTables:
    """Reads the input tables in ``data_dir``, each a file or folder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    @property
    def planes(self) -> DataFrame:
        return self.read("rooftop_planes")

    @property
    def sites(self) -> DataFrame:
        return self.read("sites")

    @property
    def matrix(self) -> DataFrame:
        return self.read("ghi_matrix")

    @property
    def readings(self) -> DataFrame:
        return self.read("readings")

    @property
    def files(self) -> DataFrame:
        return self.read("irradiance_files")

    @property
    def zip_points(self) -> DataFrame:
        return self.read("zip_points")

    @property
    def zip_directory(self) -> DataFrame:
        return self.read("zip_directory")

    @property
    def zip_boundaries(self) -> DataFrame:
        return self.read("zip_boundaries")

    def read(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = read_parquet(
                self.spark, TABLE_SCHEMAS[table], self._path(table)
            )
        return self._opened[table]

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read several tables, running their file listing and schema validation concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.read, table) for table in tables)
        )

    def stream(self, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream, after checking that any existing data has the required columns."""
        location = filesystem.Folder(self.spark, self._path(table))
        if location.is_file() or location.names("[!_.]*"):
            self.read(table)
        return stream_parquet(
            self.spark, TABLE_SCHEMAS[table], self._path(table), files_per_batch
        )

    def _path(self, table: str) -> str:
        return filesystem.join(self.data_dir, f"{table}.parquet")
