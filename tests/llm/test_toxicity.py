"""The abusive language in this file is synthetic test data and does not target anyone."""

import numpy as np
import pyarrow as pa
import pytest

from rooftop_analytics.llm import queries, toxicity
from rooftop_analytics.llm.label_model import UNKNOWN, fit_label_model
from rooftop_analytics.llm.voters import VOTERS, Voter, cast_votes
from tests.builders import frame
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_voters_match_lexicons_and_patterns():
    texts = [
        "You are such an IDIOT.",
        "“Idiotic” trash; thank you",
        "sh1t, shut up",
        "a scumble, foolproof",
        "",
    ]
    vote_masks = cast_votes(VOTERS, pa.array(texts))
    names = [
        " ".join(voter.name for bit, voter in enumerate(VOTERS) if mask >> bit & 1)
        for mask in vote_masks
    ]
    assert names == [
        "stupidity name_calling",
        "stupidity disgust courtesy",
        "dismissal masked_abuse",
        "",
        "",
    ]
    with pytest.raises(ValueError, match="stem"):
        Voter("too long", ("preposterous*",))


def simulate_votes(spark, n_rows: int):
    """Simulate five independent voters (the fifth votes negative) and a sixth that is a noisy copy of the first."""
    rng = np.random.default_rng(0)
    true_labels = rng.random(n_rows) < 0.25
    rates = np.where(
        true_labels[:, None], [0.6, 0.7, 0.5, 0.6, 0.05], [0.1, 0.02, 0.01, 0.2, 0.4]
    )
    voted = rng.random(rates.shape) < rates
    voted = np.column_stack([voted, voted[:, 0] ^ (rng.random(n_rows) < 0.03)])
    is_positive = np.array([True, True, True, True, False, True])
    accuracies = (voted & (true_labels[:, None] == is_positive)).sum(
        axis=0
    ) / voted.sum(axis=0)
    votes_table = pa.table(
        {"votes": voted @ (1 << np.arange(6)), "label": np.full(n_rows, UNKNOWN)}
    )
    return spark.createDataFrame(votes_table), is_positive, accuracies


def test_recovers_accuracies_and_correlations_without_labels(spark):
    votes_df, is_positive, accuracies = simulate_votes(spark, 50_000)
    model = fit_label_model(votes_df, is_positive)
    assert model.positive_rate == pytest.approx(0.25, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert (
        model.parents.tolist() == [-1, -1, -1, -1, -1, 0]
        and model.correlations[0, 5] > 0.8
    )
    p_single, p_correlated, p_independent = model.posterior(
        np.array([0b000001, 0b100001, 0b000011])
    )
    assert abs(p_correlated - p_single) < 0.1 and p_independent > 0.9


def test_distributed_fit_matches_local_fit(spark):
    votes_df = frame(
        spark,
        "votes long, label int",
        [(0, UNKNOWN)] * 50 + [(7, UNKNOWN)] * 9 + [(3, UNKNOWN)],
    )
    local, distributed = (
        fit_label_model(votes_df, [True] * 3, max_local_rows=limit)
        for limit in (100, 0)
    )
    assert distributed.vote_rates == pytest.approx(local.vote_rates)


def test_classifier_trains_without_labels_and_detects_abuse_in_long_text(spark):
    abuse = [
        "idiot loser",
        "pathetic scum",
        "stupid clown trash",
        "worthless moron",
        "disgusting fool",
    ]
    docs = documents(
        spark, [f"{prose(i)} {abuse[i % 5] if i % 4 == 0 else ''}" for i in range(400)]
    )
    model = toxicity.train_toxicity_model(docs)
    long_text = prose("long", 300_000)
    scores = model.score(
        pa.array([f"{long_text} what a stupid loser", long_text, prose("new"), ""])
    )
    assert scores[0] > 0.9 and (scores[1:] < 0.1).all()


def test_induces_voters_for_out_of_lexicon_abuse(spark):
    def make_text(i):
        return (
            f"{prose(i)} "
            + ["idiot scum loser", f"zorgl{prose(i, 1)}", "", "", "", "", ""][i % 7]
        )

    labels = frame(spark, LABELS_SCHEMA, [(i, int(i % 7 < 2)) for i in range(200)])
    model = toxicity.train_toxicity_model(
        documents(spark, list(map(make_text, range(1000)))), labels
    )
    assert model.voters[len(VOTERS) :] == (Voter("induced_0", ("zorgl*",)),)
    unseen_ids = range(2000, 2140)
    assert (
        model.score(pa.array(list(map(make_text, unseen_ids)))) >= 0.5
    ).tolist() == [i % 7 < 2 for i in unseen_ids]


def test_near_duplicates_of_long_text_do_not_reduce_recall_in_other_languages(spark):
    # Three synthetic languages, each with its own syllables and abusive stem.
    stems = ["zorgl", "kwarx", "fnyrp"]

    def make_text(i, n_words=60):
        syllables = [syllable + "lnr"[i % 3] for syllable in SYLLABLES]
        return f"{prose(i, n_words, syllables)} {stems[i % 3] + prose(i, 1, syllables) if i % 5 == 0 else ''}"

    near_duplicates = [
        replace_random_words(make_text(0, 2000), seed, 5) for seed in range(300)
    ]
    docs = documents(spark, [*map(make_text, range(1500)), *near_duplicates])
    labels = [(i, int(i % 5 == 0)) for i in range(450)] + [
        (i, 1) for i in range(1500, 1800)
    ]
    model = toxicity.train_toxicity_model(docs, frame(spark, LABELS_SCHEMA, labels))

    unseen_ids = np.arange(3000, 3600)
    flagged = model.score(pa.array(list(map(make_text, unseen_ids.tolist())))) >= 0.5
    recall = [
        flagged[(unseen_ids % 5 == 0) & (unseen_ids % 3 == language)].mean()
        for language in range(3)
    ]
    assert recall == [1, 1, 1]
    assert flagged[unseen_ids % 5 != 0].sum() == 0


def test_classifier_learns_rare_term_among_thousands_of_common_terms(spark):
    # Synthetic data: each rare insult appears in a different text, and "zorgl" is the only word those texts share.
    insults = [f"{first}{second}x" for first in SYLLABLES[:2] for second in SYLLABLES]
    voters = [Voter("rare", tuple(insults)), Voter("common", ("kwarx",))]
    votes_df = frame(
        spark, "votes long, label int", [(1, 1)] * 30 + [(2, 1)] * 50 + [(0, 0)] * 500
    )
    near_duplicates = [
        f"{replace_random_words(prose('long', 2000), seed, 5)} kwarx"
        for seed in range(50)
    ]
    texts = pa.array(
        [
            *near_duplicates,
            *(f"zorgl {insult}" for insult in insults),
            *["good morning"] * 500,
        ]
    )
    model = toxicity.fit_classifier(
        texts, voters, fit_label_model(votes_df, [True, True])
    )
    assert any(
        term.startswith("zor") and weight > 0
        for term, weight in zip(model.terms, model.weights)
    )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = (
        scores.filter("held_out")
        .groupBy("toxic")
        .avg("predicted")
        .orderBy("toxic")
        .collect()
    )
    assert positive_rates[0][1] <= 0.01 and positive_rates[1][1] >= 0.9


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).selectExpr("*", "'mine' AS score")
    model = toxicity.train_toxicity_model(
        docs,
        frame(spark, LABELS_SCHEMA, [(4, 1), (4, 0), (1, 0), (5, None), (None, 1)]),
    )
    scores = [
        (row.text or "", row.score)
        for row in toxicity.score_toxicity(docs, model).collect()
    ]
    assert len(scores) == docs.count() and len(set(scores)) == len(dict(scores))
    assert all(0 < score < 0.5 for _, score in scores)
    assert (
        model.score(pa.array(["you worthless idiot", "Just drop dead."])) > 0.5
    ).all()
