import numpy as np
import pyarrow as pa
import pytest

from rooftop_analytics.llm import language_id, queries
from tests.builders import frame
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "aa": "ba de fi go hu ka".split(),
    "bb": "ba de fi go ny ös".split(),
    "cc": "ша ло ми ту ве".split(),
}


def corpus(seeds, n_words) -> tuple[pa.Array, pa.Array]:
    pairs = [
        (prose(f"{lang}{seed}", n_words, SYLLABLES[lang]), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]
    return tuple(map(pa.array, zip(*pairs)))


@pytest.fixture(scope="module")
def model():
    return language_id.fit_language_model(*corpus(range(500), 60))


def test_unseen_texts_are_identified_and_accepted(model):
    texts, labels = corpus(range(1000, 1050), 40)
    predictions = model.identify(texts)
    assert predictions.field("lang_pred").equals(labels) and not any(
        predictions.field("rejected").to_pylist()
    )


def test_scores_are_calibrated_and_rejection_improves_accuracy(model):
    texts, labels = corpus(range(1000, 2000), 1)
    predictions = model.identify(texts)
    is_correct = np.asarray(predictions.field("lang_pred")) == np.asarray(labels)
    score = np.asarray(predictions.field("score"))
    rejected = np.asarray(predictions.field("rejected"))
    assert is_correct.mean() < 0.95 and score.mean() == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert (
        is_correct[rejected].mean() < 0.7
        and is_correct[~rejected].mean() > is_correct.mean()
    )


def test_rejects_unknown_script(model):
    (prediction,) = model.identify(
        pa.array(["αυτό είναι ένα κείμενο σε άλλη γραφή"])
    ).to_pylist()
    assert prediction["rejected"] and prediction["lang_pred"] in SYLLABLES


def test_classifies_long_text_without_truncation(model):
    text = f"{prose(0, 50_000, SYLLABLES['cc'])} {prose(1, 300_000, SYLLABLES['aa'])}"
    assert model.identify(pa.array([text]))[0]["lang_pred"].as_py() == "aa"


def test_supports_more_languages_than_embedding_dimensions():
    low_dim_model = language_id.fit_language_model(
        *corpus(range(50), 60), language_id.TrainingConfig(dimensions=2)
    )
    texts, labels = corpus(range(1000, 1020), 60)
    assert low_dim_model.embeddings.shape[1] == 2 and low_dim_model.identify(
        texts
    ).field("lang_pred").equals(labels)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    predictions_df = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


@pytest.mark.parametrize(
    "labels, learned",
    [([], "und"), ([(1, "xx"), (4, "en"), (5, None), (None, "yy")], "en")],
)
def test_handles_edge_case_rows_few_labels_and_conflicting_columns(
    spark, labels, learned
):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).selectExpr("*", "'mine' AS score")
    trained_model = language_id.train_language_model(
        docs_df, frame(spark, "doc_id long, label string", labels)
    )
    rows = language_id.identify_language(docs_df, trained_model).collect()
    assert len(rows) == docs_df.count() and all(row.result == "mine" for row in rows)
    for row in rows:
        expected = learned if any(map(str.isalpha, row.text or "")) else "und"
        assert (row.lang_pred, row.score, row.rejected) == (
            expected,
            float(expected != "und"),
            expected == "und",
        )
