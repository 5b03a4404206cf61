import pytest

from rooftop_analytics.operators.key_filter import BLOCK_BYTES, with_bloom_filter_flag
from rooftop_analytics.workspace import BROADCAST_BYTES_SETTING, checkpoint_with_metrics

N_KEYS = 20_000


@pytest.mark.parametrize(
    "n_blocks, least, most",
    [(1000, 0, 0.005), (4, 0.03, 0.06), (2, 0.18, 0.24), (1, 1, 1)],
)
def test_smaller_filter_has_more_false_positives_but_no_false_negatives(
    spark, configure, n_blocks, least, most
):
    configure({BROADCAST_BYTES_SETTING: str(n_blocks * BLOCK_BYTES)})
    df = spark.range(5 * N_KEYS).selectExpr(
        "nullif(string(id), '0') AS name", "id % 5 = 0 AS is_there"
    )
    flagged_df = with_bloom_filter_flag(
        df, checkpoint_with_metrics(df.filter("is_there")), ["name"], "passed"
    )
    pass_rates = dict(
        flagged_df.selectExpr("is_there", "int(passed) AS n")
        .groupBy("is_there")
        .avg("n")
        .collect()
    )
    assert flagged_df.columns == ["name", "is_there", "passed"]
    assert pass_rates[True] == 1 and least <= pass_rates[False] <= most


def test_empty_lookup_matches_no_rows(spark):
    df = spark.range(10)
    flagged_df = with_bloom_filter_flag(
        df, checkpoint_with_metrics(df.filter("id < 0")), ["id"], "passed"
    )
    assert [row.passed for row in flagged_df.collect()] == [False] * 10


def test_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        with_bloom_filter_flag(
            spark.range(3),
            checkpoint_with_metrics(spark.range(3).selectExpr("int(id) AS id")),
            ["id"],
            "passed",
        )
