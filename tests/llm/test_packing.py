import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rooftop_analytics.llm import bin_packing, packing, queries
from rooftop_analytics.llm.tokenizer import DEFAULT_FILE_NAME, TokenizerFile
from tests.builders import read_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


@cache
def tokenizer(name: str = DEFAULT_FILE_NAME) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def encode_text(text: str | None, name: str = DEFAULT_FILE_NAME) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def expand_bin_patterns(patterns) -> list[list[int]]:
    return [
        [size for size, count in contents for _ in range(count)]
        for contents, n in patterns
        for _ in range(n)
    ]


def optimal_bin_count(sizes, capacity: int) -> int:
    @cache
    def find_min_bins(remaining: tuple, free_capacities: tuple) -> int:
        if not remaining:
            return len(free_capacities)
        size, rest = remaining[-1], remaining[:-1]
        options = [
            (*free_capacities[:i], free - size, *free_capacities[i + 1 :])
            for i, free in enumerate(free_capacities)
            if free >= size
        ]
        return min(
            find_min_bins(rest, tuple(sorted(option)))
            for option in [*options, (*free_capacities, capacity - size)]
        )

    return find_min_bins(tuple(sorted(sizes)), ())


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.one_of(st.integers(1, 30), st.integers(6, 16)), max_size=10))
def test_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remainder = bin_packing.reduce_by_dominance(Counter(sizes), 30)
    bins = expand_bin_patterns(fixed_patterns)
    remaining_sizes = list(Counter(remainder).elements())
    assert sorted(sum(bins, remaining_sizes)) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )
    assert len(bins) + optimal_bin_count(remaining_sizes, 30) == optimal_bin_count(
        sizes, 30
    )


def test_reduction_fixes_singles_pairs_and_triples():
    fixed_patterns, remainder = bin_packing.reduce_by_dominance(
        Counter([99, 70, 30, 50, 27, 22, 21, 20, 20]), 100
    )
    assert (
        expand_bin_patterns(fixed_patterns)[:3] == [[99], [70, 30], [50, 27, 22]]
        and not remainder
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 20), default=0)
        loads.remove(best_load) if best_load else None
        loads.append(best_load + size)
    bins = expand_bin_patterns(bin_packing.best_fit_decreasing(Counter(sizes), 20))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        sizes
    )


def test_plan_for_trillions_of_items_is_compact_and_near_optimal():
    histogram = {
        size: int(1e10 * np.exp(-size / 700)) + size for size in range(1, 2049)
    }
    patterns = bin_packing.plan_bins(histogram, 2048)
    assert len(patterns) < 7 * 2048
    assert (
        sum(n for _, n in patterns)
        < 1.001 * sum(size * count for size, count in histogram.items()) / 2048
    )


@pytest.fixture(scope="module")
def encode():
    return TokenizerFile().encode


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.one_of(
            st.text(max_size=6),
            st.sampled_from([" ", "\n", "'s", " the", "\x85", "<|endoftext|>"]),
        )
    )
)
def test_encoder_matches_reference_tokenizer(encode, parts):
    assert encode("".join(parts)).tolist() == encode_text("".join(parts))


def test_encoder_handles_unicode_and_long_repeated_runs(encode):
    characters = [chr(code) for code in range(0x33000) if not 0xD800 <= code < 0xE000]
    for text in (
        " ".join(f"{c}'s {c}1" for c in characters),
        "ab" * 300_000,
        " " * 1_100_000 + "x",
    ):
        assert encode(text).tolist() == encode_text(text)


def test_encoder_supports_word_bpe_tokenizer():
    encode = TokenizerFile(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ).encode
    assert encode("Some  Words").tolist() == encode_text(
        "Some  Words", "word_bpe_49k.json"
    )


def assert_no_gaps(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_splits_and_packs_sample_data_with_high_utilization(spark, sample_dir):
    expected = []
    for doc in read_rows(sample_dir, "documents"):
        token_ids = np.array([*encode_text(doc["text"]), 0], "<u4")
        starts = [0, *range(len(token_ids) % 2048 or 2048, len(token_ids), 2048)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(piece.tobytes()),
                )
            )
    rows = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert assert_no_gaps(rows, 2048) <= 1.01 * sum(row.length for row in rows) / 2048


@pytest.mark.parametrize("joins", ["configure", "without_broadcasts"])
def test_edge_case_rows_round_trip_through_sequences(spark, request, joins):
    request.getfixturevalue(joins)
    rows = [
        *make_edge_case_documents(),
        *[(20 + i, " a" * size) for i, size in enumerate([62, 63, 64, 127] * 3)],
    ]
    rows += [(100 + i, prose(i, i % 20)) for i in range(200)] + [
        (99, prose("very long", 200_000))
    ]
    pieces_df = packing.pack_documents(
        with_conflicting_columns(documents(spark, rows, 5)), capacity=64
    )
    piece_rows = pieces_df.collect()
    assert_no_gaps(piece_rows, 64)
    boundary_rows = sorted(row for row in piece_rows if row.doc_id in (20, 21, 22, 23))
    assert [row.length for row in boundary_rows] == [63, 64, 1, 64, 64, 64]

    sequences = {
        row.sequence_id: row.token_ids
        for row in packing.assemble_sequences(pieces_df).collect()
    }
    tokens = Counter(
        (row.doc_id, row.start + i, token)
        for row in piece_rows
        for i, token in enumerate(
            np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
                : row.length
            ].tolist()
        )
    )
    assert tokens == Counter(
        (row[0], i, token)
        for row in rows
        for i, token in enumerate([*encode_text(row[1]), 0])
    )
