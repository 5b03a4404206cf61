"""Predict typical annual irradiance from coordinates and elevation for locations without measurements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, median, radians, sin, when

from rooftop_analytics.functions.sphere import is_valid_point
from rooftop_analytics.models.evaluation import Predictions, evaluate, role
from rooftop_analytics.models.linear import LinearModel
from rooftop_analytics.workspace import checkpoint_with_metrics


def features() -> dict[str, Column]:
    """Build quadratic latitude, elevation and Fourier longitude features, continuous across the antimeridian."""
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    fourier_terms = {
        f"{trig_fn.__name__}_{n}_longitude": trig_fn(lon_rad * n)
        for n in (1, 2, 4, 8)
        for trig_fn in (sin, cos)
    }
    return {
        "north": lat_rad,
        "north_squared": lat_rad * lat_rad,
        "elevation": col("elevation_m"),
        **fourier_terms,
    }


def train_typical_ghi_model(
    sites: DataFrame, site_totals: DataFrame, model_dir: str
) -> Predictions:
    """Train, save and evaluate a model of each site's median annual GHI. Site ids divisible by 5 are held out."""
    medians = site_totals.groupBy("site_id").agg(median("ghi").alias("typical_ghi"))
    typical_ghi = col("typical_ghi")
    is_training = col("role") == "train"
    labelled = checkpoint_with_metrics(
        sites.filter(is_valid_point())
        .join(medians, "site_id", "left")
        .withColumn("role", role(typical_ghi.isNotNull(), col("site_id") % 5 == 0)),
        training_mean=avg(when(is_training, typical_ghi)),
    )
    model = LinearModel.fit(
        labelled.frame.filter(is_training), features(), typical_ghi, ridge=1.0
    )
    model.save(sites.sparkSession, model_dir)
    return evaluate(
        labelled.frame.select(
            "site_id",
            "role",
            typical_ghi,
            model.predict(features()).alias("predicted_ghi"),
        ),
        is_test=col("role") == "test",
        error=F.abs(col("predicted_ghi") - typical_ghi),
        baseline_error=F.abs(typical_ghi - labelled.metrics["training_mean"]),
        model_dir=model_dir,
    )


def with_predicted_ghi(locations: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_ghi`` to rows with ``latitude``, ``longitude`` and ``elevation_m``."""
    prediction = LinearModel.load(locations.sparkSession, model_dir).predict(features())
    return locations.withColumn("predicted_ghi", when(is_valid_point(), prediction))
