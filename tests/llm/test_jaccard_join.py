import random

import numpy as np
import pytest

from rooftop_analytics.llm import jaccard_join, minhash
from rooftop_analytics.llm.jaccard_join import SimilarityConfig
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


def brute_force_jaccard(texts: list[str]) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    neighbors = [
        {j for j, b in enumerate(shingles) if 5 * len(a & b) >= 4 * len(a | b)}
        for a in shingles
    ]
    rows = []
    for doc_id, component in enumerate(neighbors):
        while (
            expanded := set().union(*(neighbors[j] for j in component))
        ) != component:
            component = expanded
        rows.append(
            (doc_id, min(component), len(component), len(neighbors[doc_id]) - 1)
        )
    return rows


def collect_classes(docs_df, **options) -> list[tuple]:
    rows = (
        jaccard_join.cluster_near_duplicates(docs_df, **options)
        .orderBy("doc_id")
        .collect()
    )
    return list(map(tuple, rows))


@pytest.mark.parametrize(
    "words_per_block, joins", [(2**18, "configure"), (2000, "without_broadcasts")]
)
def test_links_and_clusters_match_brute_force(spark, request, words_per_block, joins):
    request.getfixturevalue(joins)
    rng = random.Random(0)
    variants = [prose("family", 150)]
    while len(variants) < 150:
        variants.append(
            replace_random_words(rng.choice(variants), len(variants), rng.randint(1, 4))
        )
    boilerplate = [f"{prose('shared', 80)} {prose(i, 5 + i)}" for i in range(30)]
    texts = [*variants, *boilerplate, *[variants[3]] * 40, *map(prose, range(100, 130))]
    texts += [prose(100).upper(), "a b", "a  b", "a"]
    rng.shuffle(texts)
    docs_df = documents(spark, texts)
    similarity = SimilarityConfig(words_per_block=words_per_block)
    expected = brute_force_jaccard(texts)
    assert collect_classes(docs_df, similarity=similarity) == expected
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df, similarity=similarity)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {cluster_id for _, cluster_id, _, _ in expected}
    )


@pytest.fixture
def n_rows(monkeypatch) -> list[int]:
    """Record the number of tile rows sent for verification in each pass."""
    original_verify, counts = jaccard_join._verify, []
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda tiles_df, config: counts.append(tiles_df.count())
        or original_verify(tiles_df, config),
    )
    return counts


def test_prunes_candidates_that_only_share_a_passage(spark, n_rows):
    passage = prose("passage", 84)
    texts = [
        passage,
        f"{passage} {prose('a fifth', 20)}",
        *(f"{passage} {prose(i, 30)}" for i in range(2000)),
    ]
    actual = collect_classes(documents(spark, texts))
    assert actual[:2] == [(0, 0, 2, 1), (1, 0, 2, 1)] and not any(
        n_links for *_, n_links in actual[2:]
    )
    assert sum(n_rows) < 200


def test_deduplicating_large_cluster_scales_linearly(spark, n_rows):
    docs_df = documents(
        spark, [f"{prose('template', 100)} number{i}" for i in range(4000)]
    )
    assert (
        jaccard_join.drop_near_duplicates(
            docs_df, similarity=SimilarityConfig(words_per_block=4000)
        ).count()
        == 1
    )
    # An all-pairs comparison of the 101 blocks would require 101 rows per text.
    assert sum(n_rows) < 3 * 4000


def test_similarity_threshold_is_inclusive(spark):
    words = prose(0, 104).split()
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    assert collect_classes(documents(spark, texts)) == [
        (0, 0, 2, 1),
        (1, 0, 2, 1),
        (2, 2, 1, 0),
    ]


def test_compares_long_texts_without_truncation(spark):
    prefix, suffix, other_suffix = (prose(seed, 150_000) for seed in range(3))
    texts = [
        f"{prefix} {suffix}",
        replace_random_words(f"{prefix} {suffix}", 0, 100),
        f"{prefix} {other_suffix}",
    ]
    assert collect_classes(documents(spark, texts)) == [
        (0, 0, 2, 1),
        (1, 0, 2, 1),
        (2, 2, 1, 0),
    ]


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = minhash.choose_banding(0.8, 0.9999)
    assert (
        banding == minhash.Banding(bands=31, rows=6) and banding.recall(0.8) >= 0.9999
    )
    assert (
        minhash.Banding(30, 6).recall(0.8) < 0.9999
        and minhash.Banding(256 // 7, 7).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        minhash.choose_banding(0.01, 0.9999)


def test_band_collision_rate_matches_theory(spark):
    pairs = [(words := prose(seed, 104).split(), words[:84]) for seed in range(1000)]
    docs_df = documents(spark, [" ".join(words) for pair in pairs for words in pair])
    buckets_df = docs_df.select(
        "doc_id", minhash.signature("text", 5, SimilarityConfig().banding)["buckets"]
    )
    buckets = np.array([row[1] for row in sorted(buckets_df.collect())])
    collision_counts = (buckets[0::2] == buckets[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(31 * 0.8**6, rel=0.04)
    assert collision_counts.var() == pytest.approx(31 * 0.8**6 * (1 - 0.8**6), rel=0.2)


@pytest.mark.parametrize("joins", ["configure", "with_key_filters_only"])
def test_handles_edge_case_rows_and_conflicting_columns(spark, request, joins):
    request.getfixturevalue(joins)
    extra_rows = [
        (None, prose("twice")),
        (9, prose("nine", 200)),
        (9, replace_random_words(prose("nine", 200), 0, 1)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents() + extra_rows)
    )
    actual = collect_classes(docs_df)
    assert len(actual) == docs_df.count()
    assert {
        (1, 1, 4, 3),
        (None, 1, 4, 3),
        (None, None, 1, 0),
        (4, 4, 3, 2),
        (5, 5, 1, 0),
        (9, 9, 2, 1),
    } <= set(actual)

    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        -7,
        0,
        1,
        4,
        5,
        5,
        6,
        9,
        2**62,
    ]
