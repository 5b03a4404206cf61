"""A quality classifier: a support vector machine on Naive Bayes features (Wang and Manning, 2012).

A text is represented by the set of its hashed n-grams. Each indicator is scaled by its log-count
ratio between good and bad texts, and a linear model with hinge loss is fitted to the scaled
vectors by dual coordinate descent (Hsieh et al., 2008).

The n-grams cover words and word *shapes*, which encode case, punctuation and repetition but not
letters. Shapes let the model detect low-quality text in unseen words and languages.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rooftop_analytics.llm.logistic import fit_platt, sigmoid
from rooftop_analytics.llm.sampling import SampleBound, sample_labelled_texts
from rooftop_analytics.llm.words import (
    SpanHashes,
    Words,
    distinct_pairs,
    map_texts,
    iter_chunks,
    lengths_to_offsets,
    splitmix64,
    split_words,
    segment_sums,
    utf8_bytes,
)
from rooftop_analytics.workspace import broadcast_object

N_FEATURES = 2**21
_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3, 4)
_N_FOLDS = 3

# Bitmask for each non-letter ASCII character. All digits share one bit.
_PUNCTUATION_BITS = np.array(
    [
        1 if chr(byte).isdigit() else 0 if chr(byte).isalpha() else 2 << byte % 61
        for byte in range(128)
    ]
    + [0] * 128,
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the decision value of each text, after L2-normalising its scaled feature vector."""
        scaled = self.ratios[features]
        norms = np.sqrt(segment_sums(scaled * scaled, offsets))
        return (
            segment_sums(scaled * self.weights[features], offsets)
            / np.maximum(norms, 1e-9)
            + self.bias
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.slope * self.margins(*ngram_indicators(texts)) + self.intercept
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleBound = SampleBound(),
    cost: float = 4.0,
) -> QualityModel:
    """Train on a sample of ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``label``), up to ``bound``.

    Label 1 is good and any other is bad. Null ids and labels are ignored, and duplicates count once. With
    fewer than two classes, every text scores the smoothed fraction of good examples (0.5 with no data).
    """
    texts, classes = sample_labelled_texts(docs, labels, bound)
    return fit_quality_model(texts, np.asarray(classes) == 1, cost)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that the whole text is good quality.

    Null text is scored as empty, identical texts get the same score, and empty input returns no rows.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)
    return docs.withColumn(
        "score",
        map_texts(
            lambda texts: pa.array(broadcast_model.value.score(texts)),
            "double",
            text_column,
        ),
    )


def fit_quality_model(
    texts: pa.Array, is_good: np.ndarray, cost: float = 4.0
) -> QualityModel:
    """Fit the model on all texts and calibrate it by Platt scaling on out-of-fold margins."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    if not (n_good and n_bad):
        zeros = np.zeros(N_FEATURES, np.float32)
        return QualityModel(zeros, zeros, float(np.log((n_good + 1) / (n_bad + 1))))

    examples = []
    for chunk in iter_chunks(texts):
        features, offsets = ngram_indicators(texts[chunk])
        examples += np.split(features.astype(np.int32), offsets[1:-1])
    model = _fit_uncalibrated(examples, is_good, cost)
    if min(n_good, n_bad) < _N_FOLDS:
        return model

    fold_ids = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % _N_FOLDS
    margins = np.empty(len(examples))
    for holdout_fold in range(_N_FOLDS):
        train_indices = np.flatnonzero(fold_ids != holdout_fold)
        fold_model = _fit_uncalibrated(
            [examples[i] for i in train_indices], is_good[train_indices], cost
        )
        for i in np.flatnonzero(fold_ids == holdout_fold):
            margins[i] = fold_model.margins(
                examples[i], np.array([0, len(examples[i])])
            )[0]
    slope, intercept = fit_platt(margins, is_good)
    return replace(model, slope=slope, intercept=intercept) if slope > 0 else model


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as one flat array, with per-text offsets."""
    words = split_words(texts)
    word_to_text = words.text_of_word()
    text_indices, features = [], []
    for tokens, orders in (words.hashes(), _WORD_ORDERS), (
        _word_shape_features(words),
        _SHAPE_ORDERS,
    ):
        spans = SpanHashes(tokens)
        for n in orders:
            hashes = spans.between(slice(None, -n), slice(n, None))
            in_same_text = word_to_text[: len(hashes)] == word_to_text[n - 1 :]
            text_indices.append(word_to_text[n - 1 :][in_same_text])
            features.append(hashes[in_same_text] & (N_FEATURES - 1))
    text_indices, features = distinct_pairs(
        np.concatenate(text_indices), np.concatenate(features)
    )
    return features, lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))


def log_count_ratios(examples: Sequence[np.ndarray], is_good: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good texts to that in bad texts.

    Two pseudo-counts are split in proportion to the class totals, so an unseen feature gets 0.
    """
    counts = np.zeros((2, N_FEATURES), np.float32)
    for features, good in zip(examples, is_good):
        counts[int(good)][features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    bad, good = np.log(counts / totals + 2 / totals.sum())
    return good - bad


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    scales: np.ndarray,
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 20,
) -> tuple[np.ndarray, float]:
    """Minimise ``(|weights|^2 + bias^2) / 2 + cost * hinge loss`` over unit vectors of scaled indicators.

    Each step solves exactly for one example's dual variable and updates the primal weights to match.
    """
    weights = np.zeros(len(scales), np.float32)
    bias = 0.0
    alphas = np.zeros(len(examples))
    norms = [
        max(float(np.linalg.norm(scales[features])), 1e-9) for features in examples
    ]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            features = examples[i]
            vector = scales.take(features) / norms[i]
            gradient = labels[i] * (float(weights.take(features) @ vector) + bias) - 1
            curvature = float(vector @ vector) + 1
            step = min(max(alphas[i] - gradient / curvature, 0), cost) - alphas[i]
            if step:
                alphas[i] += step
                weights[features] += np.float32(step * labels[i]) * vector
                bias += step * labels[i]
                max_violation = max(max_violation, abs(step) * curvature)
        if max_violation < tolerance:
            break
    return weights, float(bias)


def _fit_uncalibrated(
    examples: Sequence[np.ndarray], is_good: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(examples, is_good)
    return QualityModel(
        ratios,
        *dual_coordinate_descent(examples, ratios, np.where(is_good, 1, -1), cost)
    )


def _word_shape_features(words: Words) -> np.ndarray:
    """Hash each word's punctuation, upper-case flag and the log-bucketed in-text count of the trigram it starts."""
    data, byte_offsets = utf8_bytes(words.vocabulary)
    punctuation_masks = np.bitwise_or.reduceat(
        _PUNCTUATION_BITS[data], byte_offsets[:-1]
    )
    shapes = splitmix64(
        punctuation_masks << 1 | np.asarray(pc.utf8_is_upper(words.vocabulary))
    )[words.ids]
    text_indices, starts, ends = words.windows(3)
    trigram_ids = words.number_runs(starts, ends, within=text_indices)
    shapes[starts] += np.minimum(np.log2(np.bincount(trigram_ids)), 4).astype(
        np.uint64
    )[trigram_ids]
    return splitmix64(shapes)
