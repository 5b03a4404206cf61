"""Toxicity scoring with weak supervision (Ratner et al., "Data programming", 2016).

1. Lexicon and regex voters (labelling functions) are applied to every document. If labels are available,
   additional lexicons are induced from them to cover abuse that the supplied voters miss.
2. The label model estimates the voters' accuracies and correlations from the votes on the whole corpus.
3. A logistic regression on words, stems and patterns is trained on that model's posterior labels. It learns
   a weight per term, including terms no voter uses, and is the only model needed for scoring.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from rooftop_analytics.llm.label_model import UNKNOWN, LabelModel, fit_label_model
from rooftop_analytics.llm.logistic import fit_sparse_logistic, sigmoid
from rooftop_analytics.llm.minhash import hash_ngrams
from rooftop_analytics.llm.sampling import SampleBound, sample_labelled_texts
from rooftop_analytics.llm.terms import extract_terms, find_terms
from rooftop_analytics.llm.voters import MAX_VOTERS, VOTERS, Voter, cast_votes
from rooftop_analytics.llm.words import map_texts, iter_chunks, splitmix64

_MAX_INDUCED_VOTERS = 16
_MIN_SUPPORT = 3
_L1_PENALTY = 0.25
_GRAM_WORDS, _N_MIN_HASHES = 3, 31


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the voters and label model used to train it."""

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float
    voters: tuple[Voter, ...]
    label_model: LabelModel

    def score(self, texts: pa.Array) -> np.ndarray:
        text_idx, term_idx = find_terms(texts, pa.array(self.terms, pa.string()))
        return sigmoid(
            self.bias + np.bincount(text_idx, self.weights[term_idx], len(texts))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    sample_bound: SampleBound = SampleBound(),
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and optional ``labels`` (``doc_id``, ``label``), where 1 is toxic.

    The label model is fitted on all documents. The induced voters and the classifier are each fitted on
    a deduplicated sample limited by ``sample_bound``. Null labels are ignored, and an id labelled both toxic
    and non-toxic is treated as toxic. If ``docs`` is empty, the model uses only the voters' terms.
    """
    voters = tuple(voters)
    if labels is not None:
        labels = (
            labels.dropna(subset=["doc_id", "label"])
            .groupBy("doc_id")
            .agg(expr("max(int(label = 1)) AS label"))
        )
        voters += induce_voters(
            *sample_labelled_texts(docs, labels, sample_bound), voters
        )

    votes = docs.select(
        "doc_id",
        map_texts(lambda t: pa.array(cast_votes(voters, t)), "long", "text").alias(
            "votes"
        ),
    )
    if labels is None:
        votes = votes.withColumn("label", lit(UNKNOWN))
    else:
        votes = votes.join(labels, "doc_id", "left").fillna(UNKNOWN, "label")
    label_model = fit_label_model(votes, [voter.toxic for voter in voters])

    texts, _ = sample_labelled_texts(
        docs, docs.select("doc_id", lit(UNKNOWN).alias("label")), sample_bound
    )
    return fit_classifier(texts, voters, label_model)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, replacing any existing column with that name.

    A term's contribution does not depend on its position or the text length. Null and empty texts get
    the model's base rate. Identical texts get identical scores, and empty input returns no rows.
    """
    return docs.withColumn(
        "score",
        map_texts(lambda texts: pa.array(model.score(texts)), "double", text_col),
    )


def induce_voters(
    texts: pa.Array, labels: pa.Array, voters: Sequence[Voter]
) -> tuple[Voter, ...]:
    """Build lexicon voters for the toxic texts that all toxic voters miss, using greedy set cover.

    The label model learns from agreement, so each missed text is covered twice, by terms that are not
    prefixes of each other. A term's gain is the number of matching texts that still need covering, minus
    its non-toxic matches. For the second cover, near-duplicates count once and only coverage above 10% of
    the missed texts counts. Otherwise, any word that a few texts happen to share would qualify.
    """
    is_toxic = np.asarray(labels) == 1
    is_missed = is_toxic & (
        _cast_votes_in_chunks([voter for voter in voters if voter.toxic], texts) == 0
    )
    texts, is_missed = (
        texts.filter(is_missed | ~is_toxic),
        is_missed[is_missed | ~is_toxic],
    )
    terms = _rank_toxic_terms(texts, is_missed.astype(float))
    weights = np.zeros(len(texts))
    weights[is_missed] = 1 / _estimate_near_duplicate_counts(texts.filter(is_missed))
    postings = _build_inverted_index(texts, terms)
    n_covers_needed = 2 * is_missed
    n_missed = weights.sum()

    def compute_gain(rows: np.ndarray) -> float:
        second_cover_gain = max(
            weights[rows][n_covers_needed[rows] == 1].sum() - n_missed / 10, 0
        )
        return (
            (n_covers_needed[rows] == 2).sum()
            + second_cover_gain
            - (~is_missed[rows]).sum()
        )

    # Lazy greedy selection: gains never increase, so the top of the heap is the best term if its gain is unchanged.
    selected_terms = []
    heap = sorted(
        (-compute_gain(rows), term_idx) for term_idx, rows in enumerate(postings)
    )
    while heap and -heap[0][0] >= _MIN_SUPPORT:
        priority, best_idx = heapq.heappop(heap)
        if (current_gain := compute_gain(postings[best_idx])) < -priority:
            heapq.heappush(heap, (-current_gain, best_idx))
        elif not any(_share_a_stem(terms[best_idx], term) for term in selected_terms):
            selected_terms.append(terms[best_idx])
            n_covers_needed[postings[best_idx]] -= 1
    n_voters = min(len(selected_terms), _MAX_INDUCED_VOTERS, MAX_VOTERS - len(voters))
    return tuple(
        Voter(f"induced_{i}", tuple(selected_terms[i::n_voters]))
        for i in range(n_voters)
    )


def fit_classifier(
    texts: pa.Array, voters: Sequence[Voter], label_model: LabelModel
) -> ToxicityModel:
    """Fit the classifier on the label model's posteriors for ``texts``.

    Each term of a toxic voter is also added as a seed example, with the voter's accuracy as its
    label, so that terms missing from the sample are still learned.
    """
    posteriors = label_model.posterior(_cast_votes_in_chunks(voters, texts))
    seeds = {
        term: accuracy
        for voter, accuracy in zip(voters, label_model.accuracies)
        if voter.toxic
        for term in voter.terms
    }
    terms = list(dict.fromkeys([*seeds, *_rank_toxic_terms(texts, posteriors)]))
    postings = _build_inverted_index(texts, terms)
    for seed_idx in range(len(seeds)):
        postings[seed_idx] = np.append(postings[seed_idx], len(texts) + seed_idx)
    # Add one empty example per seed so that the seeds do not inflate the base rate.
    empty_targets = label_model.posterior(np.zeros(len(seeds), np.int64))
    targets = np.concatenate([posteriors, list(seeds.values()), empty_targets])

    weights, bias = fit_sparse_logistic(postings, targets, _L1_PENALTY)
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(
        tuple(terms[i] for i in nonzero_idx),
        weights[nonzero_idx],
        bias,
        tuple(voters),
        label_model,
    )


def _share_a_stem(*terms: str) -> bool:
    shorter, longer = sorted((term.rstrip("*") for term in terms), key=len)
    return longer.startswith(shorter)


def _estimate_near_duplicate_counts(texts: pa.Array) -> np.ndarray:
    """Estimate each text's near-duplicate count, including itself, as the median size of its MinHash buckets."""
    salts = splitmix64(np.arange(_N_MIN_HASHES))
    signatures = []
    for chunk in iter_chunks(texts):
        text_idx, ngram_hashes = hash_ngrams(texts[chunk], _GRAM_WORDS)
        offsets = np.flatnonzero(np.diff(text_idx, prepend=-1))
        signatures.append(
            np.stack(
                [
                    np.minimum.reduceat(splitmix64(ngram_hashes ^ salt), offsets)
                    for salt in salts
                ]
            )
        )
    _, bucket_idx, bucket_sizes = np.unique(
        np.hstack(signatures), return_inverse=True, return_counts=True
    )
    return np.median(
        bucket_sizes[bucket_idx].reshape(_N_MIN_HASHES, len(texts)), axis=0
    )


def _cast_votes_in_chunks(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [cast_votes(voters, texts[chunk]) for chunk in iter_chunks(texts)]
    )


def _rank_toxic_terms(texts: pa.Array, targets: np.ndarray) -> list[str]:
    """Return the terms that occur mostly in toxic texts, sorted by support and then length, both descending."""
    toxic_texts = texts.filter(targets >= 0.5)
    term_counts = pa.chunked_array(
        [extract_terms(toxic_texts[chunk]) for chunk in iter_chunks(toxic_texts)]
    ).value_counts()
    candidates = (
        term_counts.field("values")
        .filter(term_counts.field("counts").to_numpy() >= _MIN_SUPPORT)
        .sort()
    )

    support = np.zeros(len(candidates))
    for chunk in iter_chunks(texts):
        text_idx, term_idx = find_terms(texts[chunk], candidates)
        support += np.bincount(
            term_idx, 2 * targets[chunk][text_idx] - 1, len(candidates)
        )
    order = np.lexsort(
        [-pc.utf8_length(pc.utf8_rtrim(candidates, "*")).to_numpy(), -support.round(6)]
    )
    return candidates.take(order[support[order] > _MIN_SUPPORT - 1]).to_pylist()


def _build_inverted_index(texts: pa.Array, terms: list[str]) -> list[np.ndarray]:
    """Return each term's posting list: the indices of the texts that contain it."""
    term_array = pa.array(terms, pa.string())
    pairs = []
    for chunk in iter_chunks(texts):
        text_idx, term_idx = find_terms(texts[chunk], term_array)
        pairs.append(term_idx << 32 | (text_idx + chunk.start))
    # Near-duplicates of a long text produce millions of pairs, so they are bit-packed and sorted in place.
    pairs = np.concatenate(pairs)
    pairs.sort()
    return np.split(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(len(terms)) << 32)
    )[1:]
