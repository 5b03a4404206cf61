import numpy as np
import pytest

from rooftop_analytics.llm import host_rules
from tests.builders import frame
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


def run_host_rules(docs_df, **options) -> dict:
    return {
        row.doc_id: row
        for row in host_rules.evaluate_documents(docs_df, **options).collect()
    }


def test_signals_match_hand_computed_values(spark):
    texts = [
        "a b c d e f\na b c d e f\n \n \n#é| <x>",
        "w w w w w w",
        "w w w w w",
        None,
        "",
    ]
    rows = run_host_rules(documents(spark, texts))
    assert [tuple(rows[i][name] for name in host_rules.SIGNALS) for i in range(5)] == [
        (14, 18, 4, 3, 1, 12),
        (6, 6, 0, 1, 0, 6),
        (5, 5, 0, 1, 0, 0),
        (0, 0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0, 0),
    ]


def test_value_exactly_at_threshold_passes(spark):
    def make_text_with_ten_repeated_words(n_words):
        return f"a b c d e {prose(1, n_words - 10)} a b c d e"

    texts = [
        make_text_with_ten_repeated_words(50),
        make_text_with_ten_repeated_words(49),
        prose(2, 10),
        prose(3, 9),
    ]
    rows = run_host_rules(documents(spark, texts))
    assert [rows[i].failed_rules for i in range(4)] == [
        [],
        ["repeated_words"],
        [],
        ["too_short"],
    ]


def test_detects_repetition_at_end_of_long_text(spark):
    text = " ".join(f"w{i}" for i in range(400_000)) + " w0 w1 w2 w3 w4"
    assert (
        run_host_rules(documents(spark, [text]), columns=["doc_id"])[0].n_repeat_words
        == 10
    )


@pytest.mark.parametrize(
    "joins", ["configure", "with_key_filters_only", "without_broadcasts"]
)
def test_drops_all_documents_of_low_quality_host_unless_host_is_small(
    spark, request, joins
):
    request.getfixturevalue(joins)
    host_counts = {"farm": (90, 10), "tiny": (2, 1), None: (30, 1)} | {
        f"site{i}": (i, 40) for i in range(12)
    }
    rows = [
        (0, text, "en", host)
        for host, (n_failed, n_passed) in host_counts.items()
        for text in ["junk"] * n_failed + [prose(0)] * n_passed
    ]
    passed_df = (
        host_rules.evaluate_documents(documents(spark, rows))
        .filter("size(failed_rules) = 0")
        .distinct()
    )
    passed_by_host = {row.source: row for row in passed_df.collect()}
    assert [host for host, row in passed_by_host.items() if not row.kept] == ["farm"]
    assert 0.85 < passed_by_host["farm"].host_failure_rate < 0.9
    assert (
        passed_by_host["tiny"].host_failure_rate < 0.6
        and passed_by_host["site0"].host_failure_rate > 0
    )
    assert passed_by_host[None].host_failure_rate is None
    retained_counts = dict(
        host_rules.drop_rejected(documents(spark, rows))
        .groupBy("source")
        .count()
        .collect()
    )
    assert retained_counts == {
        host: n_passed for host, (_, n_passed) in host_counts.items() if host != "farm"
    }


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    prior = host_rules.fit_beta_prior(
        frame(spark, "n_docs long, n_failed long", list(zip(sizes, failures)))
    )
    assert prior.mean == pytest.approx(
        0.2, abs=0.01
    ) and prior.strength == pytest.approx(10, rel=0.1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).selectExpr("*", "'mine' AS KEPT")
    result_df = host_rules.evaluate_documents(docs_df)
    assert (
        result_df.count() == docs_df.count()
        and dict(result_df.dtypes)["kept"] == "boolean"
        and "KEPT" not in result_df.columns
    )
    filtered_df = host_rules.drop_rejected(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(
        row.doc_id or 0 for row in filtered_df.filter("host = 'mine'").collect()
    ) == [-7, 0, 4, 4, 5, 5]
