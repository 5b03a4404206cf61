"""Join operators that handle skewed join keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from rooftop_analytics.operators.key_filter import (
    can_use_bloom_filter,
    with_bloom_filter_flag,
)
from rooftop_analytics.workspace import (
    CheckpointResult,
    checkpoint_with_metrics,
    materialize_to_parquet,
)

# A key is hot if it has more rows than one task would get in an even split across this many tasks.
# There are therefore fewer hot keys than tasks, which bounds the size of the hot key broadcast.
_SKEW_TARGET_TASKS = 10_000
_MIN_ROWS_PER_TASK = 1_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join. With ``null_safe``, null keys match each other."""
    if not null_safe:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | CheckpointResult,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    costly_keys: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with few rows per key.

    The lookup is checkpointed first to measure its size. If it is small it is broadcast, and ``facts``
    is not shuffled. Otherwise both sides are shuffled, and each hot key is salted across a number of
    tasks proportional to its row count.

    Detecting hot keys requires an extra scan of the keys of ``facts``. Set ``costly_keys`` if they are expensive
    to compute, such as cells parsed from outlines, to let adaptive query execution split skewed partitions instead.
    """
    lookup = (
        lookup
        if isinstance(lookup, CheckpointResult)
        else checkpoint_with_metrics(lookup)
    )
    if lookup.fits_broadcast or costly_keys:
        return join_on(facts, lookup.for_join(), keys, how, null_safe)

    hot_keys = broadcast(_find_hot_keys(facts, keys))
    fan_out = coalesce("_fan_out", lit(1))
    # Salt by partition ID: unlike a random salt it is stable on task retry, and unlike a hash it spreads duplicates.
    salted_facts = join_on(facts, hot_keys, keys, "left", null_safe=True).withColumn(
        "_salt", pmod(spark_partition_id(), fan_out)
    )
    salted_lookup = join_on(
        lookup.frame, hot_keys, keys, "left", null_safe=True
    ).withColumn("_salt", explode(sequence(lit(0), fan_out - 1)))
    joined = join_on(
        salted_facts.drop("_fan_out"),
        salted_lookup.drop("_fan_out").hint("merge"),
        [*keys, "_salt"],
        how,
        null_safe,
    )
    return joined.drop("_salt")


def sparse_lookup_join(
    facts: DataFrame,
    lookup: DataFrame | CheckpointResult,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Perform a ``lookup_join`` optimised for wide, mostly unmatched ``facts``. Join key types must match.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only rows that
    pass the filter are shuffled. The result is exact. If the filter is also too large, all rows are shuffled.
    """
    lookup = (
        lookup
        if isinstance(lookup, CheckpointResult)
        else checkpoint_with_metrics(lookup)
    )
    if lookup.fits_broadcast or not can_use_bloom_filter(lookup):
        return lookup_join(facts, lookup, keys, how, null_safe)

    flagged = with_bloom_filter_flag(facts, lookup, keys, "_may_match")
    candidates, unmatched = (
        flagged.filter(col("_may_match") == flag).drop("_may_match")
        for flag in (True, False)
    )
    joined = lookup_join(
        materialize_to_parquet(candidates), lookup, keys, how, null_safe
    )
    if how == "inner" or how.endswith("semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key with ``_fan_out``, the number of salt buckets it needs."""
    counts = facts.groupBy(*keys).agg(count("*").alias("_n"))
    frequent_keys = checkpoint_with_metrics(
        counts.filter(col("_n") > _MIN_ROWS_PER_TASK), n_rows=F.sum("_n")
    )
    rows_per_task = max(
        (frequent_keys.metrics["n_rows"] or 0) / _SKEW_TARGET_TASKS, _MIN_ROWS_PER_TASK
    )
    return frequent_keys.frame.select(
        *keys, ceil(col("_n") / rows_per_task).alias("_fan_out")
    ).filter("_fan_out > 1")
