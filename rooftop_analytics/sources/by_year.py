"""Readers that load selected years without scanning the files of other years."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, regexp_extract
from pyspark.sql.types import IntegerType, StructType

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.sources.tables import read_parquet, require_in_every_file

SURVEY_FILE_SCHEMA = schemas.drop_fields(
    schemas.ROOFTOP_PLANES_SCHEMA, "folder", "delivered_at"
)
SURVEY_PLANES_SCHEMA = schemas.add_fields(SURVEY_FILE_SCHEMA, survey_year=IntegerType())


def list_stored_years(spark: SparkSession, path: str) -> list[int]:
    """List the years in a dataset partitioned by ``year``."""
    folders = filesystem.Folder(spark, path).names("year=[!_]*")
    return sorted(int(name.removeprefix("year=")) for name in folders)


def read_years(
    spark: SparkSession, path: str, schema: StructType, years: Iterable[int]
) -> DataFrame:
    """Read the given years from a dataset partitioned by ``year``, skipping missing partitions."""
    available_years = sorted(set(years).intersection(list_stored_years(spark, path)))
    if not available_years:
        return schemas.create_empty_df(spark, schema)
    folders = (
        filesystem.join(filesystem.escape_glob(path), f"year={year}")
        for year in available_years
    )
    return schemas.conform_to_schema(
        spark.read.option("basePath", str(path)).parquet(*folders), schema, str(path)
    )


def read_irradiance_years(
    spark: SparkSession, root: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Read annual irradiance for the given years (all by default).

    Each year must be stored as either ``*<yyyy>.parquet`` or ``year=<yyyy>``, not both.
    """
    names = _require_folder(spark, root).names("[!_.]*.parquet")
    suffixes = (name.removesuffix(".parquet")[-4:] for name in names)
    file_years = {int(s) for s in suffixes if s.isdecimal()}
    partition_years = set(list_stored_years(spark, root))
    requested_years = file_years | partition_years if years is None else set(years)
    if duplicate_years := sorted(requested_years & file_years & partition_years):
        raise ValueError(
            f"{root} holds the years {duplicate_years} both as named datasets and as year= folders"
        )
    dfs = [read_years(spark, root, schemas.ANNUAL_IRRADIANCE_SCHEMA, requested_years)]
    for year in sorted(requested_years & file_years):
        dfs.append(
            read_parquet(
                spark,
                schemas.ANNUAL_IRRADIANCE_SCHEMA,
                _join_glob(root, f"*{year:04d}.parquet"),
            )
        )
    annual = reduce(DataFrame.union, dfs)
    require_in_every_file(annual, annual.columns)
    return annual


def read_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Read roof planes from all subfolders of ``root``, regardless of folder name."""
    data_file_glob = "*/[!_.]*"
    if not _require_folder(spark, root).names(data_file_glob):
        return schemas.create_empty_df(spark, SURVEY_FILE_SCHEMA)
    planes = read_parquet(spark, SURVEY_FILE_SCHEMA, _join_glob(root, data_file_glob))
    require_in_every_file(planes, planes.columns)
    return planes


def read_survey_years(spark: SparkSession, root: str, years: range) -> DataFrame:
    """Read roof planes for the given years from the ``<city>_<state>_<yy>`` folders under ``root``.

    ``survey_year`` is derived from the folder name and may differ from the row's ``year`` column.
    """
    if len(years) > 100:
        raise ValueError("folder names tell at most 100 years apart")
    pattern = "*_" + _glob_any_of(f"{year % 100:02d}" for year in years)
    if not (years and _require_folder(spark, root).names(pattern)):
        return schemas.create_empty_df(spark, SURVEY_PLANES_SCHEMA)
    year_suffix = regexp_extract("_metadata.file_path", r"_(\d\d)/[^/]+$", 1).cast(
        "int"
    )
    survey_year = years.start + pmod(year_suffix - years.start, lit(100))
    planes = spark.read.parquet(_join_glob(root, pattern)).withColumn(
        "survey_year", survey_year
    )
    require_in_every_file(planes, SURVEY_FILE_SCHEMA.names)
    return schemas.conform_to_schema(planes, SURVEY_PLANES_SCHEMA, str(root))


def _glob_any_of(choices: Iterable[str]) -> str:
    return "{" + ",".join(choices) + "}"


def _join_glob(root: str, pattern: str) -> str:
    return filesystem.join(filesystem.escape_glob(root), pattern)


def _require_folder(spark: SparkSession, root: str) -> filesystem.Folder:
    folder = filesystem.Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(root)
    return folder
