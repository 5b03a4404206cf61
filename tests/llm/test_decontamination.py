import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftop_analytics.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
)
from rooftop_analytics.llm.edit_distance import find_closest_span
from tests.builders import frame
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def edit_distance_last_row(pattern, text, start_anywhere: bool) -> list[int]:
    row = [0 if start_anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


@settings(deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    distance, start, end = find_closest_span(pattern, text)
    row = edit_distance_last_row(pattern, text, start_anywhere=True)
    assert (distance, end) == (min(row), row.index(min(row)))
    assert (
        edit_distance_last_row(pattern, text[start:end], start_anywhere=False)[-1]
        == distance
    )


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(error_rate=0.35, shard_bytes=500),
        MatchConfig(error_rate=0),
    ],
)
def test_leaks_match_brute_force_on_small_vocabulary(spark, matching):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randint(3, 18)) for _ in range(25)]
    texts = [rng.choices("abcd", k=rng.randint(0, 70)) for _ in range(120)]
    distances = {
        (d, i): min(edit_distance_last_row(item, text, True))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = [
        (d, i, n)
        for (d, i), n in distances.items()
        if n <= int(matching.error_rate * len(items[i]))
    ]

    docs_df = documents(spark, [" ".join(text) for text in texts])
    benchmark_df = frame(
        spark, BENCHMARK_SCHEMA, [(i, " ".join(item)) for i, item in enumerate(items)]
    )
    assert (
        sorted(
            row[:3]
            for row in find_leaks(docs_df, benchmark_df, matching=matching).collect()
        )
        == expected
    )
    clean_ids = {
        row.doc_id
        for row in drop_contaminated(docs_df, benchmark_df, matching=matching).collect()
    }
    assert clean_ids == set(range(len(texts))) - {d for d, _, _ in expected}


def test_max_edit_distance_is_inclusive_and_spans_use_code_points(spark):
    item = prose("item", 30)
    reformatted = "“" + item.upper().replace(" ", ",\n")
    texts = [
        f"😀 é {reformatted}” end",
        f"{prose(0, 300_000)} {replace_random_words(item, 1, 6)}",
        replace_random_words(item, 2, 7),
        prose(3),
    ]
    rows = (
        find_leaks(documents(spark, texts), frame(spark, BENCHMARK_SCHEMA, [(7, item)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:3] for row in rows] == [(0, 7, 0), (1, 7, 6)]
    assert texts[0][rows[0].start : rows[0].end] == reformatted[1:]


def test_item_split_across_documents_is_not_matched(spark):
    words = prose("item", 30).split()
    docs_df = documents(
        spark, [" ".join(words[:15]), " ".join(words[15:])], partitions=1
    )
    assert (
        find_leaks(
            docs_df, frame(spark, BENCHMARK_SCHEMA, [(7, " ".join(words))])
        ).count()
        == 0
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, prose("no id")),
        (4, prose("twice")),
        (4, prose("twice")),
    ]
    benchmark_df = with_conflicting_columns(
        frame(spark, BENCHMARK_SCHEMA, [*items, (5, prose("one text"))])
    )
    leaks = [
        (row.doc_id or 0, row.item_id or 0)
        for row in find_leaks(docs_df, benchmark_df).collect()
    ]
    assert sorted(leaks) == [(0, 0), *[(4, 4)] * 4, (5, 5)]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == docs_df.count() - 4
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
