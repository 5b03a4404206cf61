import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import spark_partition_id

from rooftop_analytics.operators import joins, ranking
from rooftop_analytics.operators.joins import join_on, lookup_join, sparse_lookup_join
from tests.builders import frame
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (one third hot key, one third null keys) and a lookup missing some keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    facts_df = spark.range(0, 30_000, numPartitions=20).selectExpr("id", key_expr)
    return facts_df, spark.range(400).selectExpr(
        "nullif(id, 0) AS key", "id * 2 AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_standard_join(skewed, without_broadcasts, how, null_safe):
    assert_same_rows(
        lookup_join(*skewed, ["key"], how, null_safe),
        join_on(*skewed, ["key"], how, null_safe),
    )


def test_hot_keys_are_distributed_across_partitions(
    skewed, without_broadcasts, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    partition_sizes = (
        lookup_join(*skewed, ["key"]).groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_sizes) < 30_000 / 8


@pytest.mark.parametrize(
    "how, null_safe",
    [("left", False), ("inner", True), ("semi", False), ("anti", True)],
)
def test_bloom_filter_join_matches_standard_join(
    skewed, with_key_filters_only, how, null_safe
):
    assert_same_rows(
        sparse_lookup_join(*skewed, ["key"], how, null_safe),
        join_on(*skewed, ["key"], how, null_safe),
    )


def test_unmatched_rows_bypass_shuffle(spark, with_key_filters_only, monkeypatch):
    shuffled_dfs = []
    monkeypatch.setattr(
        joins,
        "lookup_join",
        lambda df, *args: shuffled_dfs.append(df) or lookup_join(df, *args),
    )
    joined_df = sparse_lookup_join(
        spark.range(100_000), spark.range(0, 100_000, 50), ["id"], "anti"
    )
    assert joined_df.count() == 98_000 and 2_000 <= shuffled_dfs[0].count() < 2_500


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(3)
    return [
        (i, rng.choice(["hot"] * 8 + ["a", None, f"g{i}"]), float(rng.randint(0, 40)))
        for i in range(2500)
    ]


def group_scores(scores) -> dict:
    groups = {}
    for row_id, group, score in sorted(scores, key=lambda row: (row[2], row[0])):
        groups.setdefault(group, []).append((row_id, score))
    return groups


@pytest.fixture
def scored(spark, scores, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return frame(spark, "number int, team string, score double", scores)


def test_positions_and_running_sums_span_partitions(scores, scored):
    rows = ranking.with_positions(
        scored, ["team"], ["score", "number"], accumulate="score"
    ).collect()
    expected = {}
    for members in group_scores(scores).values():
        sums = list(itertools.accumulate((score for _, score in members), initial=0))
        expected |= {
            row_id: (i + 1, len(members), sums[i], sums[-1])
            for i, (row_id, _) in enumerate(members)
        }
    assert {
        r.number: (r.position, r.group_rows, r.sum_before, r.group_sum) for r in rows
    } == expected


def test_medians_are_exact(scores, scored):
    actual = {
        row.team: row.median
        for row in ranking.compute_exact_medians(
            scored, ["team"], "score", ["number"]
        ).collect()
    }
    assert actual == {
        group: statistics.median(s for _, s in members)
        for group, members in group_scores(scores).items()
    }


@pytest.mark.parametrize("k", [1, 10, ranking.MAX_PUSHDOWN_LIMIT + 5])
def test_top_k_per_group_matches_reference(scores, scored, k):
    actual = {
        row.number: row.rank
        for row in ranking.top_k_per_group(
            scored, ["team"], ["score", "number"], k
        ).collect()
    }
    assert actual == {
        n: rank
        for members in group_scores(scores).values()
        for rank, (n, _) in enumerate(members[:k], 1)
    }
