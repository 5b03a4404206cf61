import zlib

import pytest

from rooftop_analytics.llm import plain_sql, queries
from tests.builders import read_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, run_sql, write_corpus

REFERENCE_SQL = {
    queries.rule_verdicts: plain_sql.RULE_VERDICTS_SQL,
    queries.similar_documents: plain_sql.SIMILAR_DOCUMENTS_SQL,
    queries.url_verdicts: plain_sql.URL_VERDICTS_SQL,
}
MODEL_QUERIES = {
    queries.quality_scores: (5, 0),
    queries.toxicity_scores: (5, 0),
    queries.document_languages: (3, 1),
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    pages = [
        (1, None),
        (None, "HTTP://A.NET/es/?q"),
        (2, "x://www.example.com/en/"),
        (2, "x://www.example.com/en/"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_documents(),
        pages=pages,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_queries_match_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, data_dir), run_sql(REFERENCE_SQL[query], data_dir))


@pytest.mark.parametrize(
    "query",
    [
        *REFERENCE_SQL,
        *MODEL_QUERIES,
        queries.packed_pieces,
        queries.secret_findings,
        queries.benchmark_leaks,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_held_out_labels_and_source_column_do_not_leak_into_scores(
    spark, data_root, tmp_path, query
):
    data_dir, (n_folds, fold) = str(data_root / "sf0.001"), MODEL_QUERIES[query]

    def is_held_out(row) -> bool:
        return zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold

    docs = [row | {"source": "other"} for row in read_rows(data_dir, "documents")]
    docs = [row | ({"lang": "xx"} if is_held_out(row) else {}) for row in docs]
    labels = [
        row | ({"quality": 0, "toxic": 1} if is_held_out(row) else {})
        for row in read_rows(data_dir, "labels")
    ]
    result = query(spark, data_dir).toArrow()
    assert all(row["held_out"] == is_held_out(row) for row in result.to_pylist())
    assert_same_rows(
        query(spark, write_corpus(tmp_path, documents=docs, labels=labels)), result
    )
