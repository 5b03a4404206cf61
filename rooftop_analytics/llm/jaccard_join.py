"""Self-join of a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed into one *node*, so they need no comparisons.
2. Nodes are shuffled on their band hashes. A shared bucket's *leader* is the lowest node that shares
   any bucket with that bucket's lowest node.
3. All buckets with the same leader form a *group*. Similar texts collide in many bands under the same
   leader, so a text is shuffled to one or two groups rather than once per band.
4. Provably isolated texts are pruned from large groups. The rest are split into blocks, and each
   pair of blocks, a *tile*, is assigned to a task independently.
5. A task verifies its candidate pairs on their full n-gram sets. It returns an edge count and one
   spanning edge per text, never the pairs. The connected components of those edges are the clusters.

Bucket sizes are not capped, and task memory stays small for any group size. Counting the edges among m
distinct near-duplicates still takes O(m^2) comparisons, run as distributed matrix products.
Clustering alone needs far fewer: after the within-block comparisons, most of such a group is known to
be in one cluster, its *core*, and only pairs with a text outside the core remain to be verified.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    substring,
    unhex,
    zeroifnull,
)

from rooftop_analytics.llm.jaccard_loners import prune_isolated_nodes
from rooftop_analytics.llm.jaccard_tiles import TILE_KEYS, verify_tiles
from rooftop_analytics.llm.minhash import Banding, choose_banding, signature
from rooftop_analytics.llm.rows import sanitise_text, unnest_columns, nest_columns
from rooftop_analytics.operators.components import connected_components
from rooftop_analytics.operators.joins import lookup_join, sparse_lookup_join
from rooftop_analytics.workspace import checkpoint_with_metrics, materialize_to_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and block sizes for the similarity join.

    Two texts match if the Jaccard similarity of their word ``n``-gram sets is at least ``threshold``.
    Words are separated by whitespace and compared in lower case, and a text of fewer than ``n`` words
    is a single n-gram. A pair exactly at the threshold is found with probability ``recall``, a more
    similar pair with higher probability, and a less similar pair never matches. A task compares two
    blocks of up to about ``texts_per_block`` texts and ``words_per_block`` words at a time.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    texts_per_block: int = 256
    words_per_block: int = 2**17

    @property
    def banding(self) -> Banding:
        return choose_banding(self.threshold, self.recall)


def cluster_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows that match this one, including exact duplicates. A cluster is a
    connected component of matching rows, and its ``class_id`` is its lowest non-null id.

    Null is treated as empty text. All texts without words are duplicates of each other, as are repeated
    rows. Texts are never truncated. Empty input returns no rows. Other columns are ignored.
    """
    clusters = _assign_clusters(docs, id_column, text, similarity, _find_all_edges)
    return clusters.select("doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row per cluster from ``cluster_near_duplicates``, preserving the input schema.

    The row with the lowest id is kept, nulls last. Ties are broken by lowest text hash, then arbitrarily.
    """
    join_keys = ["doc_id", "text_key"]
    duplicates = checkpoint_with_metrics(
        _assign_clusters(docs, id_column, text, similarity, _find_spanning_edges)
        .filter("class_size > 1")
        .groupBy(*join_keys, "stays")
        .agg(count("*").alias("n_rows"))
        .filter("NOT stays OR n_rows > 1"),
        any_repeated=bool_or("stays"),
    )
    keyed_docs = nest_columns(docs, doc_id=col(id_column), text_key=_text_key(text))
    deduplicated = sparse_lookup_join(
        keyed_docs, duplicates, join_keys, "anti", null_safe=True
    )
    if duplicates.metrics["any_repeated"]:
        tied_rows = sparse_lookup_join(
            keyed_docs,
            duplicates.frame.filter("stays"),
            join_keys,
            "semi",
            null_safe=True,
        )
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(join_keys))
    return unnest_columns(deduplicated)


def _text_key(text: str) -> Column:
    """Return a 128-bit content hash of the text (truncated SHA-256)."""
    return unhex(substring(sha2(sanitise_text(text), 256), 1, 32))


def _assign_clusters(
    docs: DataFrame,
    id_column: str,
    text: str,
    similarity: SimilarityConfig,
    find_edges: Callable,
) -> DataFrame:
    signatures = materialize_to_parquet(
        docs.select(
            col(id_column).alias("doc_id"),
            _text_key(text).alias("text_key"),
            signature(text, similarity.n, similarity.banding).alias("signature"),
        )
    )
    nodes = materialize_to_parquet(
        signatures.groupBy("text_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "text_key",
            "first_id",
            "copies",
            "signature.*",
        )
    )
    candidates = materialize_to_parquet(_find_candidates(nodes))
    texts = docs.select(
        _text_key(text).alias("text_key"), sanitise_text(text).alias("text")
    )
    texts = sparse_lookup_join(
        texts, candidates.select("text_key"), ["text_key"], "semi"
    ).dropDuplicates(["text_key"])
    members = _group_members(
        materialize_to_parquet(candidates.join(texts, "text_key")), similarity
    )
    edges = find_edges(
        prune_isolated_nodes(members, similarity.n, similarity.threshold), similarity
    )
    clustered_docs = lookup_join(
        signatures.select("doc_id", "text_key"),
        _summarise_text_clusters(nodes, edges),
        ["text_key"],
    )
    return clustered_docs.selectExpr(
        "doc_id",
        "text_key",
        "coalesce(head.first_id, doc_id) AS class_id",
        "coalesce(class_size, 1L) AS class_size",
        "coalesce(n_links, 0L) AS n_links",
        "head IS NULL OR (head.first_id <=> doc_id AND head.text_key = text_key) AS stays",
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, each with a ``leaders`` map from colliding band to bucket leader."""
    memberships = nodes.select("node", posexplode("buckets").alias("band", "bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
        .drop("n_nodes")
    )
    memberships = materialize_to_parquet(
        lookup_join(memberships, shared_buckets, ["bucket"], "inner").drop("bucket")
    )
    parent_leaders = (
        memberships.groupBy("node")
        .agg(F.min("leader").alias("superior"), expr("bool_or(node = leader) AS leads"))
        .filter("leads AND superior < node")
        .selectExpr("node AS leader", "superior")
    )
    leaders = (
        lookup_join(memberships, parent_leaders, ["leader"])
        .groupBy("node")
        .agg(
            map_from_entries(
                collect_list(struct("band", coalesce("superior", "leader")))
            ).alias("leaders")
        )
    )
    return leaders.join(nodes.select("node", "text_key", "copies", "n_grams"), "node")


def _group_members(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per (text, group) membership, with ``share``, the fraction of a block the text occupies."""
    return candidates.selectExpr(
        "node",
        "copies",
        "text",
        f"least(greatest(n_grams / {similarity.words_per_block}, 1 / {similarity.texts_per_block}), 1) AS share",
        # Bands without a collision get a negative sentinel unique to the node.
        f"transform(sequence(0, {similarity.banding.bands - 1}), i -> coalesce(leaders[i], -1 - node)) AS leaders",
        "array_distinct(map_values(leaders)) AS leader",
    ).withColumn("leader", explode("leader"))


def _find_all_edges(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return _find_edges_outside_cores(
        members.withColumn("in_core", lit(False)), similarity
    )


def _find_spanning_edges(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a subset of edges sufficient to connect every cluster."""
    large_groups = checkpoint_with_metrics(
        members.groupBy("leader")
        .agg(ceil(F.sum("share")).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    # Hash each text in a large group into two half-size blocks, so that the overlap connects the blocks.
    hash_exprs = ", ".join(
        f"pmod(xxhash64(node, {salt}), 4 * n_blocks)" for salt in range(2)
    )
    blocks_expr = (
        f"if(n_blocks IS NULL, array(0L), array_distinct(array({hash_exprs})))"
    )
    block_members = lookup_join(members, large_groups, ["leader"]).selectExpr(
        "*", f"explode({blocks_expr}) AS block"
    )
    edges = _verify(
        block_members.selectExpr("*", "block AS other", "block AS turn"), similarity
    )
    if not large_groups.rows:
        return edges

    large_group_members = lookup_join(members, large_groups, ["leader"], "semi").join(
        _find_components(edges), "node", "left"
    )
    cores = (
        large_group_members.filter("component IS NOT NULL")
        .groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(max_by("component", "count").alias("core"))
    )
    large_group_members = lookup_join(
        large_group_members, cores, ["leader"]
    ).withColumn("in_core", expr("(component = core) IS TRUE"))
    return edges.union(_find_edges_outside_cores(large_group_members, similarity))


def _find_edges_outside_cores(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify every pair of blocks in a group, unless both are ``in_core``. Core blocks have negative ids."""
    block_counts = members.groupBy("leader").agg(
        expr("ceil(sum(if(in_core, share, 0))) AS n_core"),
        expr("ceil(sum(if(in_core, 0, share))) AS n_rest"),
    )
    tiles = (
        lookup_join(
            members, block_counts.filter("n_core > 0 OR n_rest > 1"), ["leader"]
        )
        .fillna({"n_core": 0, "n_rest": 1})
        .filter("n_rest > 0")
        .selectExpr(
            "*",
            "if(in_core, -1 - pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_rest)) AS block",
            "explode(sequence(if(in_core, 0L, -n_core), n_rest - 1)) AS other",
        )
        .withColumn(
            "turn",
            expr("greatest(block, other) * (n_core + n_rest) + least(block, other)"),
        )
    )
    return _verify(tiles, similarity)


def _verify(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare each (``block``, ``other``) pair, partitioning a group's tiles round-robin by ``turn`` to avoid skew."""
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize_to_parquet(
        tiles.select("node", "copies", "text", "leaders", "leader", "block", "other")
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartitionById(
            n_partitions, expr(f"int(pmod(hash(leader) + turn, {n_partitions}))")
        )
        .sortWithinPartitions(*TILE_KEYS)
        .mapInArrow(
            partial(verify_tiles, similarity.n, similarity.threshold),
            "node long, root long, n_links long",
        )
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.selectExpr("node AS a", "root AS b"))


def _summarise_text_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``n_links``, ``class_size`` and the representative ``head`` per ``text_key`` with an exact or near duplicate."""
    matched_nodes = materialize_to_parquet(
        nodes.select("node", "text_key", "first_id", "copies")
        .join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .filter("copies > 1 OR n_links > 0")
        .join(_find_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
    )
    clusters = matched_nodes.groupBy("component").agg(
        F.min(
            struct(isnull("first_id").alias("unnamed"), "first_id", "text_key")
        ).alias("head"),
        F.sum("copies").alias("class_size"),
    )
    return lookup_join(matched_nodes, clusters, ["component"]).select(
        "text_key", "head", "class_size", "n_links"
    )
