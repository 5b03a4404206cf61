"""Language identification from averaged subword embeddings (after Joulin et al., 2017).

The character n-grams of each word are hashed into an embedding table. A text is represented by the
mean of its n-gram embeddings, and a linear softmax layer predicts its language. Both layers are trained
by stochastic gradient descent. A holdout set is then used to calibrate the probabilities by text
length and to choose the confidence threshold below which predictions are rejected.
"""

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rooftop_analytics.llm.rows import with_fields
from rooftop_analytics.llm.sampling import SampleBound, sample_labelled_texts
from rooftop_analytics.llm.words import (
    LETTERS,
    SpanHashes,
    Words,
    map_texts,
    iter_chunks,
    concat_ranges,
    lengths_to_offsets,
    split_words,
    struct_array,
    segment_sums,
    utf8_bytes,
)
from rooftop_analytics.workspace import broadcast_object

UNDETERMINED = "und"

_GRAM_LENGTHS = (1, 2, 3, 4)
_PASSAGE_WORDS = (1, 2, 4, 8, 16, 32, 64, 128)
_BATCH_PASSAGES = 16
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on a sample limited by ``bound``.

    Predictions with a calibrated confidence of ``min_confidence`` or less are rejected. The threshold
    is raised as needed for the accepted predictions on the holdout set to reach ``precision``.
    """

    buckets: int = 2**18
    dimensions: int = 16
    learning_rate: float = 0.5
    min_steps: int = 1000
    min_confidence: float = 0.8
    precision: float = 0.99
    bound: SampleBound = SampleBound(max_rows=5_000, max_bytes=8 * 2**20)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray
    softmax: np.ndarray
    min_confidence: float
    # The logits of a text with n subwords are multiplied by sharpness * n ** length_power.
    sharpness: float = 1.0
    length_power: float = 0.0

    def logits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's uncalibrated logits and subword count. Each distinct word is looked up once."""
        buckets, offsets = _hash_subwords(words.vocabulary, len(self.embeddings))
        n_subwords = segment_sums(np.diff(offsets)[words.ids], words.offsets)
        sums = [
            segment_sums(
                segment_sums(column.take(buckets), offsets)[words.ids], words.offsets
            )
            for column in self.embeddings.T
        ]
        return (
            np.column_stack(sums) / np.maximum(n_subwords, 1)[:, None] @ self.softmax,
            n_subwords,
        )

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * n_subwords**self.length_power)[:, None]
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        predictions = np.zeros(len(texts), int)
        score = np.zeros(len(texts))
        if self.languages:
            probs = self.probabilities(
                *self.logits(split_words(texts, LETTERS).lowercased())
            )
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
            predictions = np.where(has_letter, probs.argmax(axis=1) + 1, 0)
            score = has_letter * probs.max(axis=1)
        class_names = pa.array([UNDETERMINED, *self.languages])
        return struct_array(
            lang_pred=class_names.take(predictions),
            score=score,
            rejected=score <= self.min_confidence,
        )


def train_language_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on a sample of ``docs`` (``doc_id``, ``text``), balanced over the ``label`` values of ``labels``.

    Null ids, null labels and texts without letters are ignored, and duplicates count once. With no
    training data, the model predicts ``und`` for every text.
    """
    texts, languages = sample_labelled_texts(docs, labels, config.bound, balanced=True)
    return fit_language_model(texts, languages, config)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` of the whole text, its calibrated ``score``, and ``rejected``.

    ``rejected`` flags low-confidence predictions, such as for very short texts or unknown scripts. A text
    that is null or has no letters gets ``und``, scores 0 and is rejected. Ties go to the first language
    in alphabetical order. Empty input returns no rows, and existing columns with these names are replaced.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)
    schema = "lang_pred string, score double, rejected boolean"
    return with_fields(
        docs,
        map_texts(
            lambda texts: broadcast_model.value.identify(texts), schema, text_column
        ),
    )


def fit_language_model(
    texts: pa.Array, languages: pa.Array, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit the model, holding out every fifth text of each language for calibration."""
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    texts = texts.filter(has_letter)
    class_names, classes = np.unique(
        np.array(languages.filter(has_letter).to_pylist(), str), return_inverse=True
    )
    if not len(class_names):
        return LanguageModel(
            (), np.zeros((1, 1)), np.zeros((1, 0)), config.min_confidence
        )

    is_holdout = np.zeros(len(texts), bool)
    for class_id in range(len(class_names)):
        is_holdout[
            np.flatnonzero(classes == class_id)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    train, holdout = (
        split_words(texts.filter(mask), LETTERS).lowercased()
        for mask in (~is_holdout, is_holdout)
    )
    embeddings, output_weights = _fit_minibatch_sgd(
        train, classes[~is_holdout], len(class_names), config
    )
    if len(class_names) < config.dimensions:
        # Both layers are linear, so with few languages their product is an equivalent model with fewer columns.
        embeddings = embeddings @ output_weights
        output_weights = np.eye(len(class_names))
    model = LanguageModel(
        tuple(class_names.tolist()),
        np.asfortranarray(embeddings),
        output_weights,
        config.min_confidence,
    )
    return (
        _calibrate(model, holdout, classes[is_holdout], config.precision)
        if is_holdout.any()
        else model
    )


def _hash_subwords(
    vocabulary: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word's character n-grams (with boundary markers) and per-word offsets."""
    buckets, counts = [], []
    for chunk in iter_chunks(vocabulary):
        prefixed = pc.binary_replace_slice(vocabulary[chunk], 0, 0, "<")
        data, byte_offsets = utf8_bytes(
            pc.binary_replace_slice(prefixed, 2**31, 2**31, ">")
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_starts = np.searchsorted(char_offsets, byte_offsets)
        # Unigrams exclude the boundary markers, since every word has them.
        margins = np.array([int(n == 1) for n in _GRAM_LENGTHS])
        ngram_counts = np.maximum(
            np.diff(word_starts)[:, None] - _GRAM_LENGTHS + 1 - 2 * margins, 0
        )
        starts = concat_ranges(
            (word_starts[:-1, None] + margins).ravel(), ngram_counts.ravel()
        )
        ends = starts + np.repeat(
            np.tile(_GRAM_LENGTHS, len(ngram_counts)), ngram_counts.ravel()
        )
        buckets.append(
            (
                SpanHashes(data).between(char_offsets[starts], char_offsets[ends])
                % n_buckets
            ).astype(np.int32)
        )
        counts.append(ngram_counts.sum(axis=1))
    return np.concatenate(buckets), lengths_to_offsets(np.concatenate(counts))


def _split_passages(words: Words, rng: np.random.Generator) -> tuple[Words, np.ndarray]:
    """Split texts into random-length passages of one or more words, and return them with their text indices."""
    split_points = np.cumsum(rng.choice(_PASSAGE_WORDS, len(words.ids)))
    offsets = np.union1d(split_points[split_points < len(words.ids)], words.offsets)
    return (
        replace(words, offsets=offsets),
        np.searchsorted(words.offsets, offsets[:-1], "right") - 1,
    )


def _fit_minibatch_sgd(
    words: Words, classes: np.ndarray, n_classes: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy by minibatch SGD for at least one epoch, with linear learning rate decay.

    Embeddings are initialised to zero, so an n-gram not seen in training favours no language.
    """
    rng = np.random.default_rng(0)
    buckets, offsets = _hash_subwords(words.vocabulary, config.buckets)
    passages, text_indices = _split_passages(words, rng)
    ngram_counts = np.diff(offsets)
    word_counts = passages.counts
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output_weights = rng.normal(size=(config.dimensions, n_classes)).astype(np.float32)

    n_steps = max(config.min_steps, -(-len(word_counts) // _BATCH_PASSAGES))
    for step, batch in enumerate(
        np.resize(rng.permutation(len(word_counts)), (n_steps, _BATCH_PASSAGES))
    ):
        ids = words.ids[concat_ranges(passages.offsets[batch], word_counts[batch])]
        features, column = np.unique(
            buckets[concat_ranges(offsets[ids], ngram_counts[ids])], return_inverse=True
        )
        row = np.repeat(
            np.repeat(np.arange(len(batch)), word_counts[batch]), ngram_counts[ids]
        )
        freqs = np.bincount(
            row * len(features) + column, minlength=len(batch) * len(features)
        ).reshape(len(batch), -1)
        freqs = (freqs / freqs.sum(axis=1, keepdims=True)).astype(np.float32)

        means = freqs @ embeddings[features]
        errors = _softmax(means @ output_weights)
        errors[np.arange(len(batch)), classes[text_indices[batch]]] -= 1
        errors *= config.learning_rate * (1 - step / n_steps)
        embeddings[features] -= freqs.T @ (errors @ output_weights.T)
        output_weights -= means.T @ errors / len(batch)
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel, words: Words, classes: np.ndarray, precision: float
) -> LanguageModel:
    """Calibrate on holdout texts and their passages, then raise the rejection threshold to meet ``precision``."""
    passages, text_indices = _split_passages(words, np.random.default_rng(1))
    logits, n_subwords = map(
        np.concatenate, zip(model.logits(words), model.logits(passages))
    )
    classes = np.concatenate([classes, classes[text_indices]])

    def loss(candidate: LanguageModel) -> float:
        # Label smoothing keeps the logit scale finite when every holdout text is classified correctly.
        log_probs = np.log(candidate.probabilities(logits, n_subwords) + 1e-6)
        return -log_probs[np.arange(len(classes)), classes].sum() - log_probs.mean()

    grid = itertools.product(
        np.geomspace(0.02, 8, 20).tolist(), np.linspace(0, 0.5, 6).tolist()
    )
    model = min(
        (
            replace(model, sharpness=sharpness, length_power=power)
            for sharpness, power in grid
        ),
        key=loss,
    )

    probs = model.probabilities(logits, n_subwords)
    by_confidence = np.argsort(-probs.max(axis=1))
    is_correct = (probs.argmax(axis=1) == classes)[by_confidence]
    n_accepted = (
        np.flatnonzero(
            np.cumsum(is_correct) >= precision * np.arange(1, len(classes) + 1)
        ).max(initial=-1)
        + 1
    )
    return replace(
        model,
        min_confidence=float(
            probs[by_confidence[n_accepted:]].max(initial=model.min_confidence)
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
