"""Predict developable roof area from census data for ZIPs without survey coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, log, when

from rooftop_analytics.functions.columns import is_positive_finite
from rooftop_analytics.models.evaluation import Predictions, evaluate, role
from rooftop_analytics.models.linear import LinearModel
from rooftop_analytics.operators import deliveries
from rooftop_analytics.workspace import checkpoint_with_metrics

CENSUS_FEATURES = ("population", "housing_units", "median_home_value", "land_area_km2")


def features() -> dict[str, Column]:
    """Build log-transformed census features. The model is log-log, so predicted areas are always positive."""
    return {f"log_{name}": log(name) for name in CENSUS_FEATURES}


def train_zip_area_model(
    zip_directory: DataFrame, planes: DataFrame, model_dir: str
) -> Predictions:
    """Train, save and evaluate a model of each ZIP's surveyed area. ZIPs ending in 0 or 5 are held out."""
    areas = deliveries.surveyed_zip_areas(planes).selectExpr(
        "zip", "tot_developable_area AS surveyed_area"
    )
    log_area = log("surveyed_area")
    is_training = col("role") == "train"
    labelled = checkpoint_with_metrics(
        zip_directory.join(
            areas.filter(is_positive_finite("surveyed_area")), "zip", "left"
        ).withColumn(
            "role", role(log_area.isNotNull(), expr("right(zip, 1) IN ('0', '5')"))
        ),
        training_mean=avg(when(is_training, log_area)),
    )
    model = LinearModel.fit(
        labelled.frame.filter(is_training), features(), log_area, ridge=2.0
    )
    model.save(planes.sparkSession, model_dir)
    return evaluate(
        with_predicted_area(labelled.frame, model_dir).select(
            "zip", "role", "surveyed_area", "predicted_area"
        ),
        is_test=col("role") == "test",
        error=F.abs(log("predicted_area") - log_area),
        baseline_error=F.abs(log_area - labelled.metrics["training_mean"]),
        model_dir=model_dir,
    )


def with_predicted_area(zips: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_area`` in m2 to rows with the census feature columns, any of which may be null."""
    model = LinearModel.load(zips.sparkSession, model_dir)
    return zips.withColumn("predicted_area", exp(model.predict(features())))
