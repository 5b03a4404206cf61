"""Ridge regression with mean imputation of missing features, saved as JSON and applied as a column expression."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    least,
    lit,
    stddev_pop,
    when,
)

from rooftop_analytics import filesystem
from rooftop_analytics.functions.columns import is_finite
from rooftop_analytics.workspace import checkpoint_with_metrics

_MODEL_FILE = "model.json"


def round_fitted_value(value: float) -> float:
    """Round a fitted value to 7 significant digits, since the trailing digits depend on task completion order."""
    return float(f"{value:.7g}")


@dataclass(frozen=True)
class Term:
    """A feature's weight, with its mean and range in the training set."""

    mean: float
    low: float
    high: float
    weight: float = 0.0

    def centred(self, feature: Column) -> Column:
        """Clip the feature to its training range and subtract the mean. Null or non-finite values become 0."""
        clipped = least(greatest(feature, lit(self.low)), lit(self.high))
        return when(is_finite(feature), clipped - self.mean).otherwise(0.0)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. If the training set was empty, ``intercept`` is None and all predictions are null."""

    intercept: float | None
    terms: dict[str, Term]

    @classmethod
    def fit(
        cls, df: DataFrame, features: dict[str, Column], label: Column, ridge: float
    ) -> "LinearModel":
        """Fit the model. ``ridge`` is the L2 penalty on standardised weights, as an equivalent number of rows."""
        finite_features = (
            when(is_finite(feature), feature).alias(name)
            for name, feature in features.items()
        )
        training = checkpoint_with_metrics(
            df.select(label.alias("label"), *finite_features),
            spread=stddev_pop("label"),
            mean=avg("label"),
            **{name: array(avg(name), F.min(name), F.max(name)) for name in features},
        )
        if not training.rows:
            return cls(None, {})
        stats = {name: training.metrics[name] for name in features}
        terms = {
            name: Term(round_fitted_value(mean), low, high)
            for name, (mean, low, high) in stats.items()
            if low != high
        }
        if not (terms and training.metrics["spread"]):
            return cls(round_fitted_value(training.metrics["mean"]), {})

        feature_vector = array_to_vector(
            array(*(term.centred(col(name)) for name, term in terms.items()))
        )
        regression = LinearRegression(
            solver="normal", regParam=ridge * training.metrics["spread"] / training.rows
        )
        model = regression.fit(
            training.frame.select("label", feature_vector.alias("features"))
        )
        fitted_terms = {
            name: Term(term.mean, term.low, term.high, round_fitted_value(weight))
            for (name, term), weight in zip(terms.items(), model.coefficients)
        }
        return cls(round_fitted_value(model.intercept), fitted_terms)

    def predict(self, features: dict[str, Column]) -> Column:
        intercept = lit(self.intercept).cast("double")
        return sum(
            (
                term.centred(features[name]) * term.weight
                for name, term in self.terms.items()
            ),
            intercept,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.Folder(spark, path).create_text(
            _MODEL_FILE, json.dumps(asdict(self), indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        params = json.loads(filesystem.Folder(spark, path).read_text(_MODEL_FILE))
        return cls(
            params["intercept"],
            {name: Term(**term) for name, term in params["terms"].items()},
        )
