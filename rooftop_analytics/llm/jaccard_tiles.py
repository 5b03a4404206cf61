"""Per-task verification of candidate pairs on tiles of bounded size; see ``jaccard_join``."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rooftop_analytics.llm.words import (
    distinct_pairs,
    concat_ranges,
    splitmix64,
    split_words,
)
from rooftop_analytics.operators.components import local_connected_components

# A tile is identified by its group and its two blocks.
TILE_KEYS = ("leader", "low", "high")

_NGRAMS_PER_PRODUCT = 2048


def verify_tiles(
    n: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the number of matching rows and the component ``root`` for each text with a match in a tile."""
    for _, tile_batches in itertools.groupby(
        _split_batches_by_tile(batches), key=lambda keyed_batch: keyed_batch[0]
    ):
        tile = pa.concat_batches([batch for _, batch in tile_batches])
        pairs = _find_owned_candidate_pairs(tile)
        if pairs.size:
            pairs = pairs[:, _compute_pair_jaccard(tile["text"], pairs, n) >= threshold]
        if pairs.size:
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            n_links = np.bincount(
                pairs.ravel(), copies[pairs[::-1].ravel()], len(nodes)
            ).astype(np.int64)
            roots = nodes[local_connected_components(len(nodes), pairs)]
            yield pa.record_batch(
                {"node": nodes, "root": roots, "n_links": n_links}
            ).filter(n_links > 0)


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in TILE_KEYS])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield keys[start].tolist(), batch[start:end]


def _find_owned_candidate_pairs(tile: pa.RecordBatch) -> np.ndarray:
    """Return the row pairs whose first colliding band belongs to this group, so that no pair is counted twice."""
    leader, low, high = (tile[name][0].as_py() for name in TILE_KEYS)
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    leaders = tile["leaders"].flatten().to_numpy().reshape(len(tile), -1)
    collisions = leaders[left, None, :] == leaders[None, right, :]
    is_owned = collisions.any(axis=2) & (
        np.take_along_axis(leaders[left], collisions.argmax(axis=2), axis=1) == leader
    )
    left_idx, right_idx = np.nonzero(np.triu(is_owned, 1) if low == high else is_owned)
    return np.stack([left[left_idx], right[right_idx]])


def _compute_pair_jaccard(texts: pa.Array, pairs: np.ndarray, n: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of ``pairs``, a (2, n_pairs) array of indices into ``texts``."""
    words = split_words(texts).lowercased()
    text_idx, starts, ends = words.windows(n, keep_short=True)
    ngram_ids, postings = distinct_pairs(words.number_runs(starts, ends), text_idx)
    set_sizes = np.bincount(postings)

    # Collapse n-grams with identical posting lists, such as those of a shared passage, into one weighted feature.
    doc_freq = np.bincount(ngram_ids)
    posting_offsets = np.cumsum(doc_freq) - doc_freq
    shared_ngrams = np.flatnonzero(doc_freq > 1)
    posting_hashes = np.add.reduceat(splitmix64(postings), posting_offsets)[
        shared_ngrams
    ]
    _, representatives, weights = np.unique(
        posting_hashes, return_index=True, return_counts=True
    )

    overlap = np.zeros((len(texts), len(texts)))
    for start in range(0, len(representatives), _NGRAMS_PER_PRODUCT):
        chunk_slice = slice(start, start + _NGRAMS_PER_PRODUCT)
        ngrams = shared_ngrams[representatives[chunk_slice]]
        incidence = np.zeros((len(ngrams), len(texts)))
        feature_idx = np.repeat(np.arange(len(ngrams)), doc_freq[ngrams])
        incidence[
            feature_idx,
            postings[concat_ranges(posting_offsets[ngrams], doc_freq[ngrams])],
        ] = 1
        overlap += (incidence.T * weights[chunk_slice]) @ incidence
    intersection_sizes = overlap[pairs[0], pairs[1]]
    return intersection_sizes / (set_sizes[pairs].sum(axis=0) - intersection_sizes)
