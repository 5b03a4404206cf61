"""A blocked Bloom filter on the join keys of a table that is too large to broadcast.

The filter uses at most two bytes per key and never exceeds the broadcast threshold. Each key hashes to one
block and a few bits within that block. Blocks are stored as DataFrame rows, so the filter is built with an
aggregation and probed with a broadcast join, without running Python on the executors.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    expr,
    lit,
    pmod,
    xxhash64,
)

from rooftop_analytics.functions.columns import evaluate_once
from rooftop_analytics.workspace import CheckpointResult, get_broadcast_threshold

# The size of Spark's bitmaps.
BLOCK_BYTES = 4096
_BLOCK_BITS = 8 * BLOCK_BYTES

# The false positive rate is about 0.25% at the maximum bits per key and 40% at the minimum.
_MOST_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 16, 2
_MAX_PROBES = 4


def can_use_bloom_filter(lookup: CheckpointResult) -> bool:
    """Return whether a filter within the broadcast threshold would reject most keys absent from ``lookup``."""
    return _bits_per_key(lookup) >= _FEWEST_BITS_PER_KEY


def with_bloom_filter_flag(
    df: DataFrame, lookup: CheckpointResult, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose ``keys`` may be in ``lookup``, without shuffling ``df``.

    False positives are possible, but false negatives are not. Matching is null-safe. If
    ``can_use_bloom_filter`` is false, every row is flagged true. Key types must match in both tables.
    """
    if df.select(*keys).dtypes != lookup.frame.select(*keys).dtypes:
        raise TypeError(
            f"the keys {list(keys)} must have the same types in both tables, or their hashes differ"
        )
    if not can_use_bloom_filter(lookup):
        return df.withColumn(flag_col, lit(True))

    def with_hash_and_block(keyed_df: DataFrame) -> DataFrame:
        keyed_df = keyed_df.withColumn("_key_hash", evaluate_once(xxhash64(*keys)))
        return keyed_df.withColumn(
            "_key_block", pmod("_key_hash", lit(_n_blocks(lookup)))
        )

    n_probes = min(round(_bits_per_key(lookup) * math.log(2)), _MAX_PROBES)
    bits = [
        f"int(pmod(xxhash64(_key_hash, {probe}), {_BLOCK_BITS}))"
        for probe in range(n_probes)
    ]
    blocks = (
        with_hash_and_block(lookup.frame.select(*keys))
        # Repartition first: map-side aggregation would make every task shuffle a full-size filter.
        .repartition("_key_block")
        .selectExpr("_key_block", f"explode(array({', '.join(bits)})) AS bit")
        .groupBy("_key_block")
        .agg(bitmap_construct_agg("bit").alias("_key_bits"))
    )
    all_bits_set = " AND ".join(
        f"getbit(int(conv(hex(substring(_key_bits, int({bit} DIV 8) + 1, 1)), 16, 10)), {bit} % 8) = 1"
        for bit in bits
    )
    joined = with_hash_and_block(df).join(broadcast(blocks), "_key_block", "left")
    return joined.withColumn(flag_col, expr(f"({all_bits_set}) IS TRUE")).drop(
        "_key_hash", "_key_block", "_key_bits"
    )


def _n_blocks(lookup: CheckpointResult) -> int:
    target_blocks = math.ceil(max(lookup.rows, 1) * _MOST_BITS_PER_KEY / _BLOCK_BITS)
    return min(
        target_blocks, get_broadcast_threshold(lookup.frame.sparkSession) // BLOCK_BYTES
    )


def _bits_per_key(lookup: CheckpointResult) -> float:
    return _n_blocks(lookup) * _BLOCK_BITS / max(lookup.rows, 1)
