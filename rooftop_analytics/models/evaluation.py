"""Evaluate a model against a baseline on held-out data."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, when

from rooftop_analytics import filesystem
from rooftop_analytics.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)

REPORT_FILE = "evaluation.json"


@dataclass(frozen=True)
class Evaluation:
    """Mean errors on the test set. Both are None if the test set is empty."""

    n_test_rows: int
    model_error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class Predictions:
    rows: DataFrame
    evaluation: Evaluation


def role(has_label: Column, is_held_out: Column) -> Column:
    """Assign labelled rows to the ``train`` or ``test`` split, and unlabelled rows to ``predict``."""
    return when(has_label, when(is_held_out, "test").otherwise("train")).otherwise(
        "predict"
    )


def evaluate(
    df: DataFrame,
    is_test: Column,
    error: Column,
    baseline_error: Column,
    model_dir: str,
) -> Predictions:
    """Compute the predictions and error metrics in one pass, and write a report to ``model_dir``."""
    scored = checkpoint_with_metrics(
        df,
        n_test_rows=count(when(is_test, 1)),
        model_error=avg(when(is_test, error)),
        baseline_error=avg(when(is_test, baseline_error)),
    )
    evaluation = Evaluation(**scored.metrics)
    filesystem.Folder(df.sparkSession, model_dir).create_text(
        REPORT_FILE, json.dumps(asdict(evaluation))
    )
    log.info("%s: %s", model_dir, evaluation)
    return Predictions(scored.frame, evaluation)
