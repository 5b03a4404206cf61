import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.stops import fail_first_attempt

# Fake credential, used only for testing.
CREDENTIAL = "password = madeUpValue123"


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    texts = {
        0: prose(0, 2000),
        1: "too short",
        2: prose(2, 200),
        3: prose(2, 200),
        4: replace_random_words(prose(2, 200), 0, 2),
        5: f"{prose(5)} {replace_random_words(prose('item', 30), 0, 3)}",
        6: f"{prose(6)} {CREDENTIAL}",
        7: prose(7),
    }
    docs = [(doc_id, text, "en", "a", len(text)) for doc_id, text in texts.items()]
    data_dir = write_corpus(
        tmp_path, documents=docs, benchmark=[(1, prose("item", 30))]
    )
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="TOKENIZER_DIR"
    ):
        patch.delenv("TOKENIZER_DIR")
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    packed_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}/run-*").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    doc_ids_by_stage = [sorted(row.doc_id for row in rows) for rows in stage_outputs]
    assert doc_ids_by_stage == [
        [0, 2, 3, 4, 5, 6, 7],
        [0, 2, 5, 6, 7],
        [0, 2, 6, 7],
        [0, 2, 6, 7],
    ]
    texts[6] = f"{prose(6)} password = [REDACTED]"
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in stage_outputs[-1]
    )
    assert {row.doc_id for row in packed_df.collect()} == {
        0,
        2,
        6,
        7,
    } and packed_df.count() > 4


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "stage, n_odd_rows_left",
    [*zip(dict(corpus_pipeline.STAGES).values(), [6, 8, 10, 12, 16])],
)
def test_each_stage_handles_edge_cases_conflicting_columns_and_retries(
    spark, tmp_path, stage, n_odd_rows_left, rows
):
    docs = fail_first_attempt(
        with_conflicting_columns(documents(spark, rows))
    ).selectExpr("*", "NULL AS `a.b c`")
    result = stage(
        spark,
        docs,
        write_corpus(tmp_path, benchmark=[(1, prose("twice")), (None, None)]),
    )
    assert len(result.collect()) == (n_odd_rows_left if rows else 0)
    assert stage is corpus_pipeline.pack_sequences or result.dtypes == docs.dtypes
