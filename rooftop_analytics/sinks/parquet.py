"""Writers for plain Parquet datasets partitioned by year or survey."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.sources.by_year import list_stored_years

SAVE_MODES = ("errorifexists", "overwrite", "append", "ignore")

# Spark's placeholder for a null value in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_dataset(
    df: DataFrame, path: str, *partition_by: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` as Parquet and return the dataset read back from ``path``."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(str(path))
    stored_df = df.sparkSession.read.schema(df.schema).parquet(
        filesystem.escape_glob(path)
    )
    return stored_df.select(*df.columns)


def next_run_folder(spark: SparkSession, root: str) -> str:
    """Return the next ``run-<n>`` path under ``root``, so that a rerun never duplicates or overwrites data."""
    runs = filesystem.Folder(spark, root).names("run-*")
    return filesystem.join(
        root,
        f"run-{max((int(run.removeprefix('run-')) for run in runs), default=0) + 1:06d}",
    )


def find_last_completed_run(spark: SparkSession, root: str) -> str | None:
    """Return the latest ``run-<n>`` path with a ``_SUCCESS`` marker, or None if there is none."""
    folder = filesystem.Folder(spark, root)
    completed = (
        filesystem.join(root, run)
        for run in reversed(folder.names("run-*"))
        if folder.exists(run, "_SUCCESS")
    )
    return next(completed, None)


def write_years(
    df: DataFrame, path: str, years: Iterable[int], mode: str = "errorifexists"
) -> list[int]:
    """Write the rows for ``years``, partitioned by year, and return the years written.

    The save mode applies per partition and leaves other years untouched. ``errorifexists``
    raises before anything is written. ``overwrite`` also truncates a requested year that no longer has rows.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}")
    spark = df.sparkSession
    years = set(years)
    existing_years = years.intersection(list_stored_years(spark, path))
    if existing_years and mode == "errorifexists":
        raise FileExistsError(
            f"{path} already holds the years {sorted(existing_years)}"
        )
    if mode == "ignore":
        years -= existing_years
    if not years:
        filesystem.Folder(spark, path).create()
        return []

    filtered_df = df.filter(col("year").isin(sorted(years)))
    if not (existing_years and mode == "overwrite"):
        filtered_df.write.mode("append").partitionBy("year").parquet(str(path))
        return sorted(years)

    observation = Observation()
    writer = filtered_df.observe(observation, collect_set("year").alias("years")).write
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "year"
    ).parquet(str(path))
    empty_df = schemas.create_empty_df(spark, schemas.drop_fields(df.schema, "year"))
    for year in existing_years.difference(observation.get["years"]):
        empty_df.write.mode("overwrite").parquet(filesystem.join(path, f"year={year}"))
    return sorted(years)


def write_survey_folders(planes_df: DataFrame, root: str) -> None:
    """Write planes in the survey delivery layout, one directory per ``folder``. ``root`` must not exist yet."""
    planes_df.hint("rebalance", "folder").write.partitionBy("folder").parquet(str(root))
    output_folder = filesystem.Folder(planes_df.sparkSession, root)
    for name in output_folder.names("folder=*"):
        output_folder.rename(name, name.removeprefix("folder="))
