"""Detect exact and approximate matches of benchmark items in a corpus.

An item that may differ by k edits is split into k + 1 segments (pieces). By the pigeonhole principle,
every true match contains at least one segment unchanged. Tasks look up each word n-gram in the
segment index and compute the edit distance only around the hits. There are no false negatives, and
the corpus is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    monotonically_increasing_id,
    size,
)

from rooftop_analytics.llm.edit_distance import find_closest_span
from rooftop_analytics.llm.rows import sanitise_text
from rooftop_analytics.llm.words import (
    ALPHANUMERIC,
    SpanHashes,
    map_texts,
    concat_ranges,
    lengths_to_offsets,
    split_words,
    segment_sums,
    utf8_bytes,
)
from rooftop_analytics.workspace import (
    broadcast_object,
    checkpoint_with_metrics,
    materialize_to_parquet,
)

_MATCH_FIELDS = ("item", "distance", "start", "end")
_FILTER_SLOTS = 2**22


@dataclass(frozen=True)
class MatchConfig:
    """Match tolerance and benchmark shard size for contamination detection.

    Words are alphanumeric sequences, compared in lower case, so spacing and punctuation are
    ignored. An item of m words matches a passage within ``floor(error_rate * m)`` word insertions,
    deletions or substitutions. A benchmark larger than ``shard_bytes`` is split into shards of
    about that size, each requiring one pass over the corpus.
    """

    error_rate: float = 0.2
    shard_bytes: int = 16 * 2**20

    def __post_init__(self):
        if not 0 <= self.error_rate < 1:
            raise ValueError(
                f"error_rate must be from 0 to under 1, not {self.error_rate}"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per document and matched item: ``doc_id``, ``item_id``, ``distance``, ``start`` and ``end``.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``distance`` is the word edit distance to the
    closest passage (the first on ties), which spans the code points from ``start`` to ``end``, exclusive.

    Texts and items that are null or have no words never match. Null ids are preserved, duplicate documents
    or items each produce a row, and texts are never truncated. If either input is empty, so is the
    result. Other columns are ignored.
    """
    shard_matches = [
        docs.select(
            col(id_column).alias("doc_id"),
            inline(_find_matches(shard, text_column, matching)),
        )
        .join(broadcast(shard.select("item", "item_id")), "item")
        .select("doc_id", "item_id", "distance", "start", "end")
        for shard in _shard_benchmark(benchmark, matching)
    ]
    return reduce(DataFrame.union, shard_matches)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would match, preserving the input schema. No id column is needed."""
    for shard_index, shard in enumerate(_shard_benchmark(benchmark, matching)):
        # Materialize between shards; with all filters in one plan, each task would load every shard.
        docs = materialize_to_parquet(docs) if shard_index else docs
        docs = docs.filter(size(_find_matches(shard, text_column, matching)) == 0)
    return docs


def _shard_benchmark(benchmark: DataFrame, matching: MatchConfig) -> list[DataFrame]:
    items = checkpoint_with_metrics(
        benchmark.select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            sanitise_text("text").alias("text"),
        )
    )
    n_shards = max(1, math.ceil(items.size_bytes / matching.shard_bytes))
    return [
        items.frame.filter(f"pmod(xxhash64(item), {n_shards}) = {shard}")
        for shard in range(n_shards)
    ]


def _find_matches(shard: DataFrame, text_column: str, matching: MatchConfig) -> Column:
    items = shard.select("item", "text").toArrow()
    index = _SegmentIndex(
        items["item"].to_numpy(), items["text"].combine_chunks(), matching.error_rate
    )
    broadcast_index = broadcast_object(shard.sparkSession, index)
    match_schema = ", ".join(f"{name}: long" for name in _MATCH_FIELDS)
    return map_texts(
        lambda texts: broadcast_index.value.search(texts),
        f"array<struct<{match_schema}>>",
        text_column,
    )


class _SegmentIndex:
    """Index of the item segments in one benchmark shard, sorted by hash."""

    def __init__(self, keys: np.ndarray, items: pa.Array, error_rate: float):
        words = split_words(items, ALPHANUMERIC).lowercased()
        self._keys = keys
        self._words = words.hashes()
        self._offsets = words.offsets
        self._sizes = words.counts
        self._budgets = np.floor(np.round(error_rate * self._sizes, 9)).astype(np.int64)

        n_segments = np.minimum(self._budgets + 1, self._sizes)
        item_idx = np.repeat(np.arange(len(items)), n_segments)
        segment_idx = concat_ranges(np.zeros_like(n_segments), n_segments)
        starts, ends = (
            i * self._sizes[item_idx] // n_segments[item_idx]
            for i in (segment_idx, segment_idx + 1)
        )
        hashes = SpanHashes(self._words).between(
            self._offsets[item_idx] + starts, self._offsets[item_idx] + ends
        )

        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._item_of_piece = item_idx[order]
        self._start_of_piece = starts[order]
        self._piece_lengths = np.unique(ends - starts).tolist()
        self._may_be_piece = np.zeros(_FILTER_SLOTS, bool)
        self._may_be_piece[hashes % _FILTER_SLOTS] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the closest match of every item found in it."""
        words = split_words(texts, ALPHANUMERIC).lowercased()
        hashes = words.hashes()
        data, byte_offsets = utf8_bytes(texts)
        positions, hit_hashes = self._piece_hits(hashes)
        hit_offsets = np.searchsorted(positions, words.offsets)

        results = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(np.diff(hit_offsets)):
            word_slice = slice(*words.offsets[i : i + 2])
            hits = slice(*hit_offsets[i : i + 2])
            if matches := list(
                self._verify(
                    hashes[word_slice],
                    positions[hits] - word_slice.start,
                    hit_hashes[hits],
                )
            ):
                item, distance, start, end = np.array(matches).T
                spans = (
                    words.byte_spans[
                        [[0], [1]], word_slice.start + np.array([start, end - 1])
                    ]
                    - byte_offsets[i]
                )
                continuation_bytes = np.flatnonzero(
                    data[byte_offsets[i] : byte_offsets[i + 1]] & 0xC0 == 0x80
                )
                results[i] = list(
                    zip(
                        self._keys[item],
                        distance,
                        *spans - np.searchsorted(continuation_bytes, spans),
                    )
                )
        return pa.array(
            results, pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS]))
        )

    def _piece_hits(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of each n-gram that matches a segment, sorted by position."""
        span_hashes = SpanHashes(word_hashes)
        positions = np.empty(0, np.int64)
        hit_hashes = np.empty(0, np.uint64)
        for length in self._piece_lengths:
            ngram_hashes = span_hashes.between(
                slice(None, -length), slice(length, None)
            )
            candidates = np.flatnonzero(
                self._may_be_piece[ngram_hashes % _FILTER_SLOTS]
            )
            hits = candidates[_isin_sorted(ngram_hashes[candidates], self._hashes)]
            positions = np.append(positions, hits)
            hit_hashes = np.append(hit_hashes, ngram_hashes[hits])
        order = np.argsort(positions)
        return positions[order], hit_hashes[order]

    def _verify(
        self, text: np.ndarray, positions: np.ndarray, hit_hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (item, distance, start, end) for each item that matches within its edit budget near a text's hits."""
        for item, windows in self._windows(
            positions, hit_hashes, self._promising_pieces(text, hit_hashes)
        ).items():
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            spans = (
                (low, find_closest_span(pattern, text[low:high].tolist()))
                for low, high in windows
            )
            distance, end, neg_start = min(
                (edits, low + end, -(low + start)) for low, (edits, start, end) in spans
            )
            if distance <= self._budgets[item]:
                yield item, distance, -neg_start, end

    def _promising_pieces(self, text: np.ndarray, hit_hashes: np.ndarray) -> np.ndarray:
        """Return the matched segments, excluding items with more words missing from the text than edits allowed.

        Thousands of items may share a boilerplate phrase, and this prunes nearly all of them in one step.
        """
        starts, ends = (
            np.searchsorted(self._hashes, np.unique(hit_hashes), side)
            for side in ("left", "right")
        )
        segments = concat_ranges(starts, ends - starts)
        items, segment_to_item = np.unique(
            self._item_of_piece[segments], return_inverse=True
        )
        is_missing = ~_isin_sorted(
            self._words[concat_ranges(self._offsets[items], self._sizes[items])],
            np.sort(text),
        )
        is_candidate = (
            segment_sums(is_missing, lengths_to_offsets(self._sizes[items]))
            <= self._budgets[items]
        )
        return segments[is_candidate[segment_to_item]]

    def _windows(
        self, positions: np.ndarray, hit_hashes: np.ndarray, segments: np.ndarray
    ) -> dict[int, list[tuple[int, int]]]:
        """Return the candidate windows for each item, merging overlaps so that each word is scanned once."""
        windows = defaultdict(list)
        items = self._item_of_piece[segments]
        offsets = self._start_of_piece[segments]
        starts, ends = (
            np.searchsorted(self._hashes[segments], hit_hashes, side).tolist()
            for side in ("left", "right")
        )
        for position, start, end in zip(positions.tolist(), starts, ends):
            for item, offset in zip(items[start:end], offsets[start:end]):
                low = max(0, position - offset - self._budgets[item])
                high = position - offset + self._sizes[item] + self._budgets[item]
                while windows[item] and windows[item][-1][1] >= low:
                    previous = windows[item].pop()
                    low = min(low, previous[0])
                    high = max(high, previous[1])
                windows[item].append((low, high))
        return windows


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
