"""A generative label model for weak supervision, fitted on mostly unlabelled data.

Each voter (labelling function) votes or abstains depending on a latent class. Given the class, a voter
may also depend on one other voter, so correlated voters are not counted as independent evidence.
Expectation maximisation (EM) estimates the vote rates and a Chow-Liu forest of dependencies. Only
strong correlations become dependencies; otherwise the model could explain away any agreement between
voters. Labelled rows keep their class, which anchors the fit.

The model is always somewhat misspecified, so unlabelled rows can degrade the fit. They are
down-weighted if that clearly improves predictions on the labelled rows (Nigam et al., 2000).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from rooftop_analytics.llm.logistic import sigmoid
from rooftop_analytics.workspace import checkpoint_with_metrics

UNKNOWN = -1

# The prior gives each voter one pseudo-vote with this accuracy.
_PRIOR_ACCURACY = 0.9
_PRIOR_POSITIVE_RATE = 0.05
_STRONG_CORRELATION = 0.5
_MAX_ITERATIONS = 100
_UNLABELLED_WEIGHTS = (1.0, 0.1, 0.01, 0.001)
_MIN_LOSS_IMPROVEMENT = 3.0  # In log-likelihood units.

_VoteCounts = pa.Table | pa.RecordBatch
_Statistic = Callable[[_VoteCounts], np.ndarray]


@dataclass(frozen=True)
class LabelModel:
    positive_rate: float
    accuracies: np.ndarray  # Fraction of each voter's votes that are correct.
    parents: (
        np.ndarray
    )  # Each voter's parent in the dependency forest, or -1 for a root.
    correlations: np.ndarray  # Pairwise within-class correlations between voters.
    vote_rates: np.ndarray  # Vote probability, indexed by [class, parent voted, voter].

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote bitmask."""
        voted = _unpack_votes(votes, len(self.parents))
        rates = np.where(
            voted[:, self.parents],
            self.vote_rates[:, 1, None],
            self.vote_rates[:, 0, None],
        )
        neg_log_prob, pos_log_prob = np.log(np.where(voted, rates, 1 - rates)).sum(
            axis=2
        )
        return sigmoid(
            pos_log_prob
            - neg_log_prob
            + np.log(self.positive_rate / (1 - self.positive_rate))
        )


def fit_label_model(
    votes_df: DataFrame, is_positive: Sequence[bool], max_local_rows: int = 50_000
) -> LabelModel:
    """Fit a label model on all rows of ``votes`` (bit j for voter j) and ``label`` (0, 1 or ``UNKNOWN``).

    ``is_positive`` gives the class each voter votes for. Rows are first aggregated by votes and label.
    Up to ``max_local_rows`` groups are collected to the driver once; with more, each iteration is a Spark job.
    """
    tallies = checkpoint_with_metrics(
        votes_df.groupBy("votes", "label").count(),
        any_known=bool_or(col("label") != UNKNOWN),
    )
    local_tallies = (
        tallies.frame.toArrow().sort_by("votes")
        if tallies.rows <= max_local_rows
        else None
    )

    def sum_statistic(statistic: _Statistic) -> np.ndarray:
        return (
            _sum_statistic_on_spark(tallies.frame, statistic)
            if local_tallies is None
            else statistic(local_tallies)
        )

    weights = (
        _UNLABELLED_WEIGHTS if tallies.metrics["any_known"] else _UNLABELLED_WEIGHTS[:1]
    )
    models = [
        _expectation_maximisation(sum_statistic, np.array(is_positive, bool), weight)
        for weight in weights
    ]
    losses = [
        sum_statistic(partial(_labelled_log_loss, model)).item() for model in models
    ]
    return next(
        model
        for model, loss in zip(models, losses)
        if loss <= min(losses) + _MIN_LOSS_IMPROVEMENT
    )


def _expectation_maximisation(
    sum_statistic: Callable[[_Statistic], np.ndarray],
    is_positive: np.ndarray,
    unlabelled_weight: float,
) -> LabelModel:
    n_voters = len(is_positive)

    def initial_posterior(votes: np.ndarray) -> np.ndarray:
        return np.where(
            _unpack_votes(votes, n_voters)[:, is_positive].any(axis=1),
            _PRIOR_ACCURACY,
            _PRIOR_POSITIVE_RATE,
        )

    posterior, prev_counts = initial_posterior, None
    for _ in range(_MAX_ITERATIONS):
        counts = sum_statistic(
            partial(_expected_counts, posterior, n_voters, unlabelled_weight)
        )
        model = _estimate_model(
            counts.reshape(2, n_voters + 1, n_voters + 1), is_positive
        )
        if prev_counts is not None and np.allclose(
            counts, prev_counts, rtol=1e-3, atol=0.1
        ):
            break
        posterior, prev_counts = model.posterior, counts
    return model


def _unpack_votes(votes: np.ndarray, n_voters: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(n_voters) & 1).astype(bool)


def _expected_counts(
    posterior: Callable, n_voters: int, unlabelled_weight: float, tallies: _VoteCounts
) -> np.ndarray:
    """Compute expected vote co-occurrence counts per class. An appended all-ones column gives the totals."""
    votes, label, count = (
        tallies[name].to_numpy() for name in ("votes", "label", "count")
    )
    positive_prob = np.where(label == UNKNOWN, posterior(votes), label)
    weight = count * np.where(label == UNKNOWN, unlabelled_weight, 1)
    voted = np.column_stack([_unpack_votes(votes, n_voters), np.ones(len(votes))])
    return np.ravel(
        [
            (voted.T * (weight * class_prob)) @ voted
            for class_prob in (1 - positive_prob, positive_prob)
        ]
    )


def _labelled_log_loss(model: LabelModel, tallies: _VoteCounts) -> np.ndarray:
    votes, label, count = (
        tallies[name].to_numpy() for name in ("votes", "label", "count")
    )
    label_prob = np.where(label == UNKNOWN, 1, 1 - abs(label - model.posterior(votes)))
    return -(count * np.log(np.maximum(label_prob, 1e-12))).sum(keepdims=True)


def _sum_statistic_on_spark(tallies: DataFrame, statistic: _Statistic) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in map(statistic, batches):
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    cells = (
        tallies.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cells.toArrow().sort_by("cell")["value"].to_numpy()


def _estimate_model(counts: np.ndarray, is_positive: np.ndarray) -> LabelModel:
    voters = np.arange(len(is_positive))
    totals = counts[:, -1:, -1:]
    marginal = counts[:, -1:, :-1]
    joint = counts[:, :-1, :-1]
    marginal_t = marginal.transpose(0, 2, 1)
    # Contingency tables, indexed by [other voter voted, this voter voted, class, other voter, this voter].
    tables = np.maximum(
        [
            [totals - marginal_t - marginal + joint, marginal - joint],
            [marginal_t - joint, joint],
        ],
        0,
    )
    covariances = (joint - marginal_t * marginal / np.maximum(totals, 1e-9)).sum(axis=0)
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-9))
    correlations = covariances / np.outer(std_devs, std_devs)
    parents = _fit_dependency_forest(tables, correlations >= _STRONG_CORRELATION)
    parent_tables = tables[..., parents, voters]

    prior = np.where([~is_positive, is_positive], _PRIOR_ACCURACY, 1 - _PRIOR_ACCURACY)
    n_votes = marginal[:, 0] + prior
    marginal_rates = n_votes / (totals[:, 0] + 2)
    conditional_rates = (parent_tables[:, 1] + 2 * marginal_rates) / (
        parent_tables.sum(axis=1) + 2
    )
    return LabelModel(
        positive_rate=float(
            (totals[1].item() + _PRIOR_POSITIVE_RATE) / (totals.sum() + 1)
        ),
        accuracies=n_votes[is_positive.astype(int), voters] / n_votes.sum(axis=0),
        parents=parents,
        correlations=correlations,
        vote_rates=np.where(parents < 0, marginal_rates, conditional_rates).transpose(
            1, 0, 2
        ),
    )


def _fit_dependency_forest(tables: np.ndarray, allowed_edges: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum-likelihood forest, with a BIC penalty per edge."""
    totals = tables.sum(axis=(0, 1))
    expected = (
        tables.sum(axis=0, keepdims=True)
        * tables.sum(axis=1, keepdims=True)
        / (totals + 1e-9)
    )
    gains = (tables * np.log((tables + 1e-9) / (expected + 1e-9))).sum(axis=(0, 1, 2))
    gains -= np.log(totals.sum(axis=0) + 2)

    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        voter = np.where(unvisited, best_gains, -1).argmax()
        unvisited[voter] = False
        improved = unvisited & allowed_edges[voter] & (gains[voter] > best_gains)
        parents[improved], best_gains[improved] = voter, gains[voter][improved]
    return parents
