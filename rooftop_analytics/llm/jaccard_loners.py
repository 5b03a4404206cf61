"""Exact, linear-time pruning of isolated nodes from the very large groups in ``jaccard_join``.

Boilerplate shared by millions of texts puts them all in one bucket, even though few are similar. If more
than ``1 - threshold`` of a text's n-grams are unique to it within its group, it cannot have a match there.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from rooftop_analytics.llm.minhash import hash_ngrams
from rooftop_analytics.llm.words import (
    distinct_pairs,
    iter_chunks,
    splitmix64,
    struct_array,
)
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import checkpoint_with_metrics

# Up to this many blocks, an all-pairs comparison costs no more than pruning.
_SMALL_GROUP_BLOCKS = 4
_MULTIPLE_NODES = -1


def prune_isolated_nodes(members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Drop members of large groups that provably have no match in their group. Some isolated nodes may remain.

    ``members`` has the columns ``leader``, ``node``, ``text`` and ``share`` (fraction of a block).
    """
    group_sizes = members.groupBy("leader").agg(ceil(F.sum("share")).alias("n_blocks"))
    large_groups = checkpoint_with_metrics(
        group_sizes.filter(col("n_blocks") > _SMALL_GROUP_BLOCKS)
    )
    if not large_groups.rows:
        return members
    isolated_nodes = (
        lookup_join(
            members.select("leader", "node", "text"), large_groups, ["leader"], "inner"
        )
        .mapInArrow(
            partial(_partition_ngrams, n),
            "leader long, hand long, grams array<struct<gram: long, node: long, part: double>>",
        )
        .groupBy("leader", "hand")
        .applyInArrow(_unique_ngram_fractions, "leader long, node long, part double")
        .groupBy("leader", "node")
        .agg(F.sum("part").alias("unshared"))
        .filter(F.round("unshared", 9) > round(1 - threshold, 9))
    )
    return lookup_join(members, isolated_nodes, ["leader", "node"], "anti")


def _partition_ngrams(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each group's n-grams into one partition (``hand``) per block.

    Each entry has its source ``node`` and ``part``, the fraction of that node's n-grams it represents.
    An n-gram is emitted once per chunk of texts, so that boilerplate does not skew any partition.
    """
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        if len(batch)
        for chunk_slice in iter_chunks(batch["text"])
    ):
        leader, node, n_blocks = (
            chunk[name].to_numpy() for name in ("leader", "node", "n_blocks")
        )
        text_idx, hashes = hash_ngrams(chunk["text"], n)
        ngrams, ngram_ids = np.unique(
            (hashes ^ splitmix64(leader)[text_idx]).view(np.int64), return_inverse=True
        )
        ngram_ids, text_idx = distinct_pairs(ngram_ids, text_idx)
        doc_freq = np.bincount(ngram_ids)
        source_idx = text_idx[np.cumsum(doc_freq) - 1]
        entries = struct_array(
            gram=ngrams,
            node=np.where(doc_freq > 1, _MULTIPLE_NODES, node[source_idx]),
            part=1 / np.bincount(text_idx)[source_idx],
        )

        partition_keys = np.stack([leader[source_idx], ngrams % n_blocks[source_idx]])
        order = np.lexsort(partition_keys)
        starts = np.flatnonzero(
            np.diff(partition_keys[:, order], prepend=-1).any(axis=0)
        )
        partitions = pa.ListArray.from_arrays(
            np.append(starts, len(order)), entries.take(order)
        )
        yield pa.record_batch(
            [*partition_keys[:, order[starts]], partitions], ["leader", "hand", "grams"]
        )


def _unique_ngram_fractions(hand: pa.Table) -> pa.Table:
    ngram, node, fraction = (
        field.to_numpy() for field in hand["grams"].combine_chunks().flatten().flatten()
    )
    _, first_idx, counts = np.unique(ngram, return_index=True, return_counts=True)
    unique_idx = first_idx[(counts == 1) & (node[first_idx] != _MULTIPLE_NODES)]
    nodes, node_idx = np.unique(node[unique_idx], return_inverse=True)
    unique_fractions = np.bincount(node_idx, fraction[unique_idx]).astype(float)
    return pa.table(
        {
            "leader": np.full(len(nodes), hand["leader"][0].as_py()),
            "node": nodes,
            "part": unique_fractions,
        }
    )
