import itertools
import random
import re

import pytest

from rooftop_analytics.operators.components import (
    connected_components,
    edges_by_shared_key,
)
from tests.builders import frame


def reference_components(edges: list[tuple]) -> set[frozenset]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(nodes)
        for nodes in {id(c): c for c in components.values()}.values()
        if len(nodes) > 1
    }


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(4)
    shuffled_chain = itertools.pairwise(rng.sample(range(-(10**15), 0), 1500))
    ordered_chain = itertools.pairwise(range(10_000, 10_800))
    star = [(20_000, 20_000 + leaf) for leaf in range(900)]
    random_edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(600)]
    return [
        *shuffled_chain,
        *ordered_chain,
        *star,
        *random_edges,
        *random_edges[:50],
        (5000, 5000),
    ]


@pytest.mark.parametrize("edges_per_task", [10**6, 150])
def test_connected_components_match_reference(spark, edges, edges_per_task):
    actual = {}
    for node, component in connected_components(
        frame(spark, "a long, b long", edges), edges_per_task
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_plan_size_estimates_do_not_compound_across_iterations(spark, capsys):
    chain_df = spark.range(1000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    connected_components(chain_df, edges_per_task=30).explain("cost")
    assert not re.search(r"sizeInBytes=[\d.]+E\+\d{3}", capsys.readouterr().out)


def test_shared_key_produces_star_graph_instead_of_clique(spark):
    edges_df = edges_by_shared_key(
        spark.range(3000).selectExpr("id AS node", "id % 2 AS key"), ["key"]
    )
    assert edges_df.filter("a != b").distinct().count() == 2998
