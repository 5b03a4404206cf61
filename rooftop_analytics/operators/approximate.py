"""Approximate market statistics computed from sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    expr,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rooftop_analytics.functions.columns import is_finite, is_positive_finite
from rooftop_analytics.functions.energy import developable_area, solar_energy
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import geocoding, irradiance, outlines, potential
from rooftop_analytics.operators.joins import join_on, lookup_join
from rooftop_analytics.workspace import checkpoint_with_metrics


def building_counts(planes: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count planes and estimate distinct buildings per ``level``: ``year_state``, ``year``, ``state`` and ``all``.

    One HyperLogLog sketch is built per year and state, then merged to produce the other levels.
    The standard error is 0.8% at the default sketch size.
    """
    sketches = (
        planes.filter("bldg_fid IS NOT NULL")
        .groupBy("year", "state")
        .agg(
            count("*").alias("n_planes"),
            hll_sketch_agg(xxhash64("folder", "bldg_fid"), sketch_bits).alias("sketch"),
        )
    )
    level = get(lit(["year_state", "year", "state", "all"]), grouping_id().cast("int"))
    return (
        sketches.cube("year", "state")
        .agg(
            level.alias("level"),
            F.sum("n_planes").alias("n_planes"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_buildings"),
        )
        .select("level", "year", "state", "n_planes", "n_buildings")
    )


def plane_size_quantiles(
    planes: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate state and national percentiles of developable area per plane, with a rank error of 1/``accuracy``."""
    return (
        planes.select("state", developable_area().alias("size"))
        .filter(is_finite("size"))
        .rollup("state")
        .agg(
            expr("if(grouping(state) = 1, 'nation', 'state') AS scope"),
            count("*").alias("n_planes"),
            percentile_approx(
                "size", [pct / 100 for pct in percentiles], accuracy
            ).alias("dev_area"),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("scope", "state", "n_planes", inline(arrays_zip("pct", "dev_area")))
        .select("scope", "state", "pct", "n_planes", "dev_area")
    )


def sampled_market_size(
    planes: DataFrame,
    zip_points: DataFrame,
    annual: DataFrame,
    per_state: int = 2000,
    precision: int = DEFAULT_PRECISION,
    seed: int = 0,
    row_key: Sequence[str] = ("gid", "_metadata.file_name", "_metadata.row_index"),
) -> DataFrame:
    """Estimate each state's solar energy by geocoding the outlines of at most ``per_state`` sampled planes.

    The total area is exact; only mean irradiance is estimated from the sample. States with at most
    ``per_state`` planes are geocoded in full. Sampling is deterministic given ``seed`` and ``row_key``,
    whose columns must uniquely identify every row, including duplicates. The default key uses the
    row's position in its Parquet file.

    One scan of three narrow columns computes the totals. A second scan samples before any shuffle.
    """
    row_hash = xxhash64(lit(seed), *row_key).alias("ticket")
    eligible = planes.select(
        "state",
        developable_area().alias("area"),
        "year",
        "zip",
        outlines.OUTLINE_COLUMN,
        row_hash,
    )
    eligible = eligible.filter(is_positive_finite("area"))
    state_totals = checkpoint_with_metrics(
        eligible.groupBy("state").agg(
            count("*").alias("n_planes"), F.sum("area").alias("dev_area")
        )
    )
    sample = _priority_sample(
        lookup_join(eligible, state_totals, ["state"], "inner", null_safe=True),
        per_state,
    )
    geocoded = geocoding.geometries_to_cells(sample, zip_points, precision)
    state_irradiance = (
        potential.with_cell_irradiance(
            geocoded, irradiance.compute_cell_year_means(annual, precision)
        )
        .groupBy("state")
        .agg(
            count("*").alias("n_located"),
            expr("sum(stands_for * coalesce(avg_ghi, 0)) / sum(stands_for) AS avg_ghi"),
        )
    )
    n_planes = col("n_planes")
    return join_on(
        state_totals.frame, state_irradiance, ["state"], null_safe=True
    ).select(
        "state",
        n_planes,
        "dev_area",
        when(n_planes <= per_state, n_planes)
        .otherwise(col("n_located"))
        .alias("n_sampled"),
        solar_energy("dev_area").alias("solar_power"),
    )


def _priority_sample(planes: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` planes per state, weighted by ``area``, with adjusted weights in ``stands_for``.

    Uses priority sampling (Duffield, Lund and Thorup, 2007). To reduce the shuffle and sort, rows are
    prefiltered by a priority threshold that about twice ``sample_size`` planes are expected to exceed.
    """
    uniform = (shiftrightunsigned("ticket", 11) + 1) / float(2**53)
    min_priority = when(
        col("n_planes") > sample_size, col("dev_area") / (2 * sample_size)
    ).otherwise(0.0)
    state_window = Window.partitionBy("state")
    cutoff_priority = F.max(when(col("rank") == sample_size + 1, col("priority"))).over(
        state_window
    )
    return (
        planes.withColumn("priority", col("area") / uniform)
        .filter(col("priority") > min_priority)
        .withColumn(
            "rank", row_number().over(state_window.orderBy(desc("priority"), "ticket"))
        )
        .withColumn("stands_for", greatest("area", min_priority, cutoff_priority))
        .filter(col("rank") <= sample_size)
    )
