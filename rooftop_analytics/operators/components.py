"""Distributed connected components for graphs of any size and diameter.

Each task computes the components of a bounded partition of the edges. Connections between
partitions are contracted into a smaller graph, repeating until it fits in one partition. Nodes
are contracted by random priority, so the number of iterations is logarithmic even on a long chain
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, expr

from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_to_parquet,
)

EDGES_PER_TASK = 1_000_000


def edges_by_shared_key(memberships: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges (``a``, ``b``) that connect all ``node`` values with the same keys.

    Each node is linked only to its group's minimum node, so n nodes need fewer than n distinct edges.
    """
    groups = checkpoint_with_metrics(
        memberships.groupBy(*keys)
        .agg(
            F.min("node").alias("a"),
            F.max("node").alias("b"),
            (count("*") > 2).alias("has_more"),
        )
        .filter("a != b"),
        any_more=bool_or("has_more"),
    )
    edges = groups.frame.select("a", "b")
    if not groups.metrics["any_more"]:
        return edges
    large_group_members = lookup_join(
        memberships, groups.frame.filter("has_more").select(*keys, "a"), keys, "inner"
    )
    return edges.union(large_group_members.select("a", "node"))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    Edge endpoints ``a`` and ``b`` must be longs. Each component is labelled with one of its node IDs.
    """
    contractions = []
    for seed in itertools.count():
        remaining = checkpoint_with_metrics(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        n_tasks = max(1, math.ceil(remaining.rows / edges_per_task))
        # Neighbours tend to have close IDs, so range partitioning resolves most components in the first iteration.
        partitioned = (
            remaining.frame.repartitionByRange(n_tasks, "a", "b")
            if n_tasks > 1
            else remaining.frame.coalesce(1)
        )
        priorities = (
            f"xxhash64({endpoint}, {seed}) AS {endpoint}_priority" for endpoint in "ab"
        )
        local_components = partitioned.selectExpr("a", "b", *priorities).mapInArrow(
            _contract_partition, "node long, component long"
        )
        if n_tasks == 1:
            break
        parents, edges = _shrink(materialize_to_parquet(local_components), seed)
        contractions.append(parents)

    components = checkpoint(local_components)
    for parents in reversed(contractions):
        components = lookup_join(
            parents, components.withColumnRenamed("node", "parent"), ["parent"]
        )
        components = components.selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
    return components


def with_component(
    nodes: DataFrame, memberships: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``component`` of each ``node``, treating nodes that share keys in ``memberships`` as connected."""
    components = connected_components(edges_by_shared_key(memberships, keys))
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def local_connected_components(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Map each node of an in-memory graph to its component's minimum node. ``endpoints`` has one column per edge."""
    root = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return root


def _shrink(local_components: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``parent`` in the contracted graph, and that graph's edges.

    Only boundary nodes, which appear in multiple partitions, still connect components. There are usually few.
    """
    boundary_nodes = checkpoint_with_metrics(
        local_components.groupBy("node")
        .agg(
            expr(f"min_by(component, xxhash64(component, {seed})) AS parent"),
            count("*").alias("n_shares"),
        )
        .filter("n_shares > 1")
        .drop("n_shares")
    )
    members = lookup_join(
        local_components.toDF("member", "node"), boundary_nodes, ["node"]
    )
    members = members.selectExpr(
        "member AS node", "coalesce(parent, node) AS star_parent"
    )
    members = checkpoint(members.join(boundary_nodes.for_join(), "node", "left"))
    parents = boundary_nodes.frame.union(
        members.filter("parent IS NULL").select("node", "star_parent")
    )
    return parents, members.filter("parent IS NOT NULL").selectExpr(
        "parent AS a", "star_parent AS b"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in an edge partition to the lowest-priority node in its local component."""
    batches = list(batches)
    if not batches:
        return
    a, b, a_priority, b_priority = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    priority_order = np.argsort(np.concatenate([a_priority, b_priority])[first_indices])
    nodes = nodes[priority_order]
    endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[local_connected_components(len(nodes), endpoints)],
        }
    )
