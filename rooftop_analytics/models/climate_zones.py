"""Cluster sites into climate zones by their seasonal irradiance profiles."""

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    count,
    expr,
    from_json,
    lit,
    size,
    transform,
    zip_with,
)

from rooftop_analytics import filesystem
from rooftop_analytics.functions import series
from rooftop_analytics.models.linear import round_fitted_value
from rooftop_analytics.operators import weather
from rooftop_analytics.workspace import checkpoint_with_metrics

_CENTRES_FILE = "centres.json"
_PROFILES_PER_TASK = 50_000


def seasonal_profiles(matrix: DataFrame, files: DataFrame) -> DataFrame:
    """Compute a ``profile`` of mean daily GHI by month for each site with valid samples in all twelve months."""
    return (
        weather.compute_site_month_sums(matrix, files, clean=True)
        .filter("n_samples > 0")
        .groupBy("site_id", "month")
        .agg(weather.pooled_mean("ghi", "n_samples").alias("mean"))
        .groupBy("site_id")
        .agg(expr("sort_array(collect_list(struct(month, mean))).mean AS profile"))
        .filter(size("profile") == 12)
    )


def train_zone_model(
    profiles: DataFrame, model_dir: str, n_zones: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster the profiles with k-means, save the cluster centres and add each site's ``zone``.

    Zones are numbered from 0 in ascending order of irradiance.
    """
    checkpoint = checkpoint_with_metrics(profiles)
    centres = []
    if checkpoint.rows:
        # Initial centres are sampled per partition, so deterministic partitioning makes runs reproducible.
        distinct_profiles = (
            checkpoint.frame.groupBy("profile")
            .agg(count("*").alias("n_sites"))
            .repartition(math.ceil(checkpoint.rows / _PROFILES_PER_TASK), "profile")
            .sortWithinPartitions("profile")
            .withColumn("features", array_to_vector("profile"))
        )
        model = KMeans(
            k=n_zones,
            seed=seed,
            weightCol="n_sites",
            maxIter=100,
            tol=1.0,
            solver="row",
        ).fit(distinct_profiles)
        centres = sorted(
            (
                [round_fitted_value(value) for value in centre]
                for centre in model.clusterCenters()
            ),
            key=sum,
        )
    filesystem.Folder(profiles.sparkSession, model_dir).create_text(
        _CENTRES_FILE, json.dumps(centres)
    )
    return with_zone(checkpoint.frame, model_dir)


def with_zone(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Assign each ``profile`` to the ``zone`` with the nearest saved cluster centre."""
    centres_json = filesystem.Folder(profiles.sparkSession, model_dir).read_text(
        _CENTRES_FILE
    )
    squared_distances = transform(
        from_json(lit(centres_json), "array<array<double>>"),
        lambda centre: series.total(
            zip_with("profile", centre, lambda a, b: (a - b) * (a - b)), 0.0
        ),
    )
    nearest_zone = series.bind(
        squared_distances, lambda values: array_position(values, array_min(values)) - 1
    )
    return profiles.withColumn("zone", nearest_zone.cast("int"))
