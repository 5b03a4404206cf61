import random

import numpy as np
import pyarrow as pa
import pytest

from rooftop_analytics.llm import quality_classifier, queries
from rooftop_analytics.llm.logistic import fit_platt, sigmoid
from rooftop_analytics.llm.sampling import SampleBound, sample_labelled_texts
from tests.builders import frame
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_dual_coordinate_descent_reaches_the_primal_optimum():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((60, 8)) < 0.5
    scales = rng.normal(size=8).astype(np.float32)
    feature_mask[:, 0] = True
    vectors = (
        feature_mask
        * scales
        / np.linalg.norm(feature_mask * scales, axis=1, keepdims=True)
    )
    signs = np.where(
        vectors @ rng.normal(size=8) + rng.normal(scale=0.3, size=60) > 0, 1, -1
    )
    examples = [np.flatnonzero(row) for row in feature_mask]
    weights, bias = quality_classifier.dual_coordinate_descent(
        examples, scales, signs, 2.0, 1e-5, 2000
    )

    def objective(w):
        return (
            w @ w / 2
            + 2.0 * np.maximum(1 - signs * (vectors @ w[:-1] + w[-1]), 0).sum()
        )

    fitted = np.append(weights, bias)
    assert all(
        objective(fitted) <= objective(fitted + step) + 1e-3
        for step in rng.normal(scale=0.02, size=(2000, 9))
    )


def test_log_count_ratios_are_signed_by_class_and_zero_for_unseen_features():
    examples = [np.array(features) for features in ([0, 1], [0, 1], [0, 2], [0, 2])]
    shared, positive, negative, unseen = quality_classifier.log_count_ratios(
        examples, np.array([True, True, False, False])
    )[:4]
    assert (
        (shared, unseen) == (0, 0)
        and positive == pytest.approx(np.log(3))
        and negative == pytest.approx(-np.log(3))
    )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    assert fit_platt(
        margins, rng.random(len(margins)) < sigmoid(3 * margins - 1)
    ) == pytest.approx((3, -1), abs=0.1)


def test_detects_low_quality_text_with_unseen_vocabulary():
    def make_corpus(seeds, syllables):
        good = [
            prose(seed, random.Random(seed).randint(30, 200), syllables)
            for seed in seeds
        ]
        bad = [text.upper().replace(" ", "!! ") for text in good[::3]]
        bad += [text.replace(" ", " | ") for text in good[1::3]] + [
            (text[:30] + " ") * 20 for text in good[2::3]
        ]
        return pa.array(good + bad), np.repeat([True, False], len(good))

    model = quality_classifier.fit_quality_model(
        *make_corpus(range(60), "ba de fi go hu ka".split())
    )
    texts, is_good = make_corpus(range(100, 130), "ñu ça öl wy zé qi".split())
    assert ((model.score(texts) >= 0.5) == is_good).all()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = (
        scores.filter("held_out")
        .groupBy("quality")
        .avg("predicted")
        .orderBy("quality")
        .collect()
    )
    assert positive_rates[0][1] <= 0.2 and positive_rates[1][1] >= 0.97


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    texts = [prose(i, 20) for i in range(200)] + [prose("copied", 20)] * 100
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(i, int(i < 10)) for i in range(5000)] + [(None, 1), (3, None)],
    )

    def draw_sample(bound, partitions=3, **options):
        sample = sample_labelled_texts(
            documents(spark, texts, partitions), labels, bound, **options
        )
        return tuple(column.to_pylist() for column in sample)

    assert sorted(draw_sample(SampleBound())[0]) == sorted(set(texts))
    assert draw_sample(SampleBound(max_rows=40)) == draw_sample(
        SampleBound(max_rows=40), partitions=7
    )
    assert 1800 < sum(map(len, draw_sample(SampleBound(max_bytes=2000))[0])) <= 2000
    sampled_labels = draw_sample(SampleBound(max_rows=30), balanced=True)[1]
    assert len(sampled_labels) <= 30 and sum(sampled_labels) >= 9


@pytest.mark.parametrize(
    "labels, constant",
    [([], 0.5), ([(4, 1)], 2 / 3), ([(4, 1), (4, 0), (1, 0), (5, 1), (None, 0)], None)],
)
def test_handles_edge_cases_few_labels_and_conflicting_columns(spark, labels, constant):
    docs = documents(spark, [*make_edge_case_documents(), (9, prose(9, 300_000))])
    docs = with_conflicting_columns(docs).selectExpr("*", "'mine' AS score")
    model = quality_classifier.train_quality_model(
        docs, frame(spark, LABELS_SCHEMA, labels)
    )
    scores = [
        (row.text or "", row.score)
        for row in quality_classifier.score_quality(docs, model).collect()
    ]
    assert len(scores) == docs.count() and len(set(scores)) == len(dict(scores))
    assert all(
        0 < score < 1 and score == pytest.approx(constant or score)
        for _, score in scores
    )
