"""MinHash signatures of word n-grams, split into bands for locality-sensitive hashing (LSH)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rooftop_analytics.llm.words import (
    SpanHashes,
    map_texts,
    splitmix64,
    split_words,
    struct_array,
)


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two texts are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int = 256) -> Banding:
    """Choose the most rows per band that reach ``recall`` at ``threshold``, to minimise false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            f"need 0 < threshold <= 1 and 0 < recall < 1, not {threshold} and {recall}"
        )
    for rows in range(max_hashes, 0, -1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= recall:
            bands = (
                1
                if threshold == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            )
            return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each lowercased word n-gram. A text under ``n`` words is one n-gram."""
    words = split_words(texts).lowercased()
    text_indices, starts, ends = words.windows(n, keep_short=True)
    return text_indices, SpanHashes(words.hashes()).between(starts, ends)


def signature(text_column: str, n: int, banding: Banding) -> Column:
    """Return a struct of the ``n_grams`` count and LSH ``buckets``, one hash per band. Bands share no buckets."""
    multipliers = (
        splitmix64(np.arange(banding.bands * banding.rows)).astype(np.uint32) | 1
    )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        text_indices, hashes = hash_ngrams(texts, n)
        ngrams = hashes.astype(np.uint32)
        text_starts = np.searchsorted(text_indices, np.arange(len(texts)))
        # The n-gram hashes are already well mixed, so multiplying by an odd number is a sufficient permutation.
        minhashes = np.stack(
            [
                np.minimum.reduceat(ngrams * multiplier, text_starts)
                for multiplier in multipliers
            ]
        )
        buckets = splitmix64(np.arange(banding.bands))[:, None]
        for row in minhashes.reshape(banding.rows, banding.bands, len(texts)):
            buckets = splitmix64(buckets ^ row)
        offsets = np.arange(len(texts) + 1) * banding.bands
        return struct_array(
            n_grams=np.diff(text_starts, append=len(ngrams)),
            buckets=pa.ListArray.from_arrays(offsets, buckets.T.ravel().view(np.int64)),
        )

    return map_texts(
        compute_signatures, "n_grams long, buckets array<long>", text_column
    )
