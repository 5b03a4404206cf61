"""Impute missing sloped areas for roof planes.

The ratio of sloped to flat area depends only on roof pitch, which is similar within a building and,
to a lesser degree, across buildings of the same size class in the same survey. The model estimates the
mean log ratio at each level of this hierarchy, shrinking groups with few planes towards their parent.
"""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from rooftop_analytics import filesystem
from rooftop_analytics.functions.columns import is_positive_finite
from rooftop_analytics.models.evaluation import Predictions, evaluate, role
from rooftop_analytics.operators import deliveries
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.sinks.parquet import write_dataset

LARGE_BUILDING_M2 = 1000.0

# Coarsest to finest: each level's grouping keys and the prior weight of its parent, as a number of planes.
_LEVELS = (
    (["is_large"], 2.0),
    (["is_large", "folder"], 2.0),
    (["is_large", "folder", "bldg_fid"], 0.3),
)
_ALL_KEYS = _LEVELS[-1][0]
_RATIOS_SCHEMA = "is_large boolean, folder string, bldg_fid long, n_planes long, log_ratio_sum long, level int"
# Log ratios are summed as fixed-point integers at this resolution to keep the sums deterministic.
_RESOLUTION = 1e-6


def _is_large() -> Column:
    return coalesce("footprint_m2", "flatarea_m2") >= LARGE_BUILDING_M2


def fit_ratios(training: DataFrame, model_dir: str) -> None:
    """Compute the plane count and log ratio sum for each group at every level in one pass, and save them."""
    log_ratio = F.round((log("slopearea_m2") - log("flatarea_m2")) / _RESOLUTION).cast(
        "long"
    )
    level = expr(
        f"{len(_ALL_KEYS)} - {' - '.join(f'grouping({key})' for key in _ALL_KEYS)}"
    )
    ratios = (
        training.withColumn("is_large", _is_large())
        .rollup(*_ALL_KEYS)
        .agg(
            count("*").alias("n_planes"),
            F.sum(log_ratio).alias("log_ratio_sum"),
            level.alias("level"),
        )
        .filter(f"level < {len(_LEVELS)} OR bldg_fid IS NOT NULL")
    )
    write_dataset(ratios, filesystem.join(model_dir, "ratios"), "level")


def with_predicted_slope_area(planes: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_m2`` to planes with a flat area. Predictions are null if the training set was empty."""
    ratios = planes.sparkSession.read.schema(_RATIOS_SCHEMA).parquet(
        filesystem.join(model_dir, "ratios")
    )
    global_stats = ratios.filter("level = 0").first()
    global_mean = lit(
        global_stats and global_stats.log_ratio_sum / global_stats.n_planes
    ).cast("double")
    df = planes.withColumns({"is_large": _is_large(), "_mean": global_mean})
    for level, (keys, prior_weight) in enumerate(_LEVELS, start=1):
        group_stats = ratios.filter(f"level = {level}").selectExpr(
            *keys, "n_planes AS _n", "log_ratio_sum AS _sum"
        )
        smoothed_mean = (zeroifnull("_sum") + col("_mean") * prior_weight) / (
            zeroifnull("_n") + prior_weight
        )
        df = (
            lookup_join(df, group_stats, keys)
            .withColumn("_mean", smoothed_mean)
            .drop("_n", "_sum")
        )
    area = col("flatarea_m2") * exp(col("_mean") * _RESOLUTION)
    clipped_area = least(
        greatest(area, lit(sys.float_info.min)), lit(sys.float_info.max)
    )
    return df.select(
        *planes.columns, when(area.isNotNull(), clipped_area).alias("predicted_m2")
    )


def train_slope_area_model(planes: DataFrame, model_dir: str) -> Predictions:
    """Train, save and evaluate the model on the current planes, holding out each ``gid`` divisible by 5."""
    labelled = (
        deliveries.get_current_plane_attributes(planes)
        .filter(is_positive_finite("flatarea_m2"))
        .withColumn(
            "role", role(is_positive_finite("slopearea_m2"), col("gid") % 5 == 0)
        )
    )
    fit_ratios(labelled.filter("role = 'train'"), model_dir)
    predictions = with_predicted_slope_area(labelled, model_dir)
    return evaluate(
        predictions.select(
            "gid", "role", "flatarea_m2", "slopearea_m2", "predicted_m2"
        ),
        is_test=col("role") == "test",
        error=F.abs(try_divide("predicted_m2", "slopearea_m2") - 1),
        baseline_error=F.abs(try_divide("flatarea_m2", "slopearea_m2") - 1),
        model_dir=model_dir,
    )
