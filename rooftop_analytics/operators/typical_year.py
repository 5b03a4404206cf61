"""Build a typical year of daily irradiance per site from its most representative months."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    dayofyear,
    element_at,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from rooftop_analytics.functions import series
from rooftop_analytics.operators import irradiance

_DAYS_IN_MONTH = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def select_typical_months(matrix: DataFrame, files: DataFrame) -> DataFrame:
    """For each site and ``month``, select the ``year`` whose daily values best match the long-term distribution.

    Only months with a plausible value for every day are candidates, and ``n_years`` is their count.
    29 February is ignored. ``distance`` is the Finkelstein-Schafer statistic: the mean absolute difference
    between a month's empirical CDF and the pooled CDF of all candidates, evaluated at the month's own
    values. Ties are broken by the earliest year.
    """
    n_days = element_at(lit(_DAYS_IN_MONTH), col("month"))
    # Shuffle raw samples, which are a quarter of the size of scaled ones. Group size is bounded
    # at one month of samples per year.
    scored_candidates = (
        irradiance.with_scale_factor(matrix, files)
        .withColumn("month", explode(expr("sequence(1, 12)")))
        .withColumn(
            "samples",
            F.slice("ghi_raw", dayofyear(series.first_of_month("month")), n_days),
        )
        .filter(
            (size("samples") == n_days)
            & series.is_flawless("samples", "psm_scale_factor")
        )
        .groupBy("site_id", "month")
        .agg(
            sort_array(
                collect_list(struct("year", "psm_scale_factor", "samples"))
            ).alias("candidates")
        )
        .withColumn(
            "distances",
            arrow_udf(_compute_distribution_distances, "array<double>")("candidates"),
        )
        .withColumn(
            "best",
            expr(
                "array_min(transform(distances, (d, i) -> struct(round(d, 9), i AS i))).i"
            ),
        )
    )
    return scored_candidates.selectExpr(
        "site_id",
        "month",
        "size(candidates) AS n_years",
        "candidates[best].year AS year",
        "distances[best] AS distance",
        "transform(candidates[best].samples, sample -> sample / candidates[best].psm_scale_factor) AS daily_ghi",
    ).withColumn("ghi", series.total("daily_ghi", 0.0))


def _compute_distribution_distances(competitions: pa.Array) -> pa.Array:
    candidates = competitions.flatten()
    candidate_ids = pc.list_parent_indices(candidates.field("samples")).to_numpy()
    pool_ids = pc.list_parent_indices(competitions).to_numpy()[candidate_ids]
    scale_factors = candidates.field("psm_scale_factor").to_numpy()[candidate_ids]
    values = candidates.field("samples").flatten().to_numpy() / scale_factors
    ranks = np.unique(values, return_inverse=True)[1]

    def ecdf(group_ids: np.ndarray) -> np.ndarray:
        keys = group_ids << 32 | ranks
        sizes = np.bincount(group_ids)
        return (
            np.searchsorted(np.sort(keys), keys, "right")
            - (np.cumsum(sizes) - sizes)[group_ids]
        ) / sizes[group_ids]

    distances = np.bincount(
        candidate_ids, abs(ecdf(candidate_ids) - ecdf(pool_ids))
    ) / np.bincount(candidate_ids)
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(pc.list_value_length(competitions))], distances
    )
