"""Compute estimates from survey files and stored annual irradiance, without rereading the raw matrices."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rooftop_analytics import filesystem, schemas
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import potential
from rooftop_analytics.plans import refresh
from rooftop_analytics.sinks.parquet import (
    find_last_completed_run,
    next_run_folder,
    write_dataset,
)
from rooftop_analytics.sources.by_year import read_irradiance_years, read_surveys
from rooftop_analytics.sources.tables import read_parquet
from rooftop_analytics.workspace import run_concurrently

ESTIMATION_METHODS = {
    "plane": potential.plane_potential,
    "zip_cell": potential.zip_cell_potential,
    "zip": potential.zip_potential,
}


def store_estimates(
    surveys_dir: str,
    irradiance_dir: str,
    zip_points: DataFrame,
    output_dir: str,
    precision: int = DEFAULT_PRECISION,
    methods: Sequence[str] = tuple(ESTIMATION_METHODS),
) -> dict[str, DataFrame]:
    """Run each of ``methods`` over all survey folders and stored years, write the results and read them back.

    Each run writes plain Parquet, partitioned by year, to a new ``<method>/run-<n>`` directory under
    ``output_dir``, so a rerun never duplicates rows or overwrites earlier output.
    """
    if not methods or set(methods) - set(ESTIMATION_METHODS):
        raise ValueError(
            f"methods must be some of {', '.join(ESTIMATION_METHODS)}, not {list(methods)}"
        )
    spark = zip_points.sparkSession
    planes = read_surveys(spark, surveys_dir)
    annual_ghi = read_irradiance_years(spark, irradiance_dir)

    def run_method(method: str) -> DataFrame:
        estimates = ESTIMATION_METHODS[method](
            planes, zip_points, annual_ghi, precision
        )
        return write_dataset(
            estimates,
            next_run_folder(spark, filesystem.join(output_dir, method)),
            "year",
        )

    unique_methods = list(dict.fromkeys(methods))
    return dict(
        zip(
            unique_methods,
            run_concurrently(
                spark, *(partial(run_method, name) for name in unique_methods)
            ),
        )
    )


def read_zip_estimates(spark: SparkSession, path: str) -> DataFrame:
    """Read per-ZIP estimates from a refresh's completed years, the last completed run, or plain Parquet."""
    if refresh.is_refresh_output(spark, path):
        return refresh.read_estimates(spark, path)
    folder = filesystem.Folder(spark, find_last_completed_run(spark, path) or path)
    if folder.exists("_SUCCESS") and not folder.names("[!_.]*"):
        return schemas.create_empty_df(spark, schemas.ZIP_ESTIMATES_SCHEMA)
    return read_parquet(
        spark, schemas.ZIP_ESTIMATES_SCHEMA, filesystem.escape_glob(folder.path)
    )
