"""Ranks, running sums and medians that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from rooftop_analytics.functions.columns import ColumnOrName
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import checkpoint

# Largest per-group limit that Spark applies before the shuffle as well as after it
# (the default of spark.sql.optimizer.windowGroupLimitThreshold).
MAX_PUSHDOWN_LIMIT = 1000


def top_k_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1, without sending a whole large group to one task."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k <= MAX_PUSHDOWN_LIMIT:
        ranked = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
        )
        return ranked.filter(col(rank_col) <= k)
    top_rows = with_positions(df, group_keys, order_by).filter(col("position") <= k)
    return top_rows.select(*df.columns, col("position").cast("int").alias(rank_col))


def with_positions(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    accumulate: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the group size ``group_rows``.

    If ``accumulate`` names a column, also add its exclusive running sum ``sum_before`` and its ``group_sum``.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned,
    numbered within each partition, and offset by the totals of the preceding partitions.
    """
    # Range boundaries are randomly sampled, so checkpoint to keep partition IDs stable across reuse.
    helper_cols = {"_slice": spark_partition_id(), "_whole_table": lit(True)}
    partitioned = checkpoint(
        df.repartitionByRange(*group_keys, *order_by).withColumns(helper_cols)
    )
    group_keys = list(group_keys) or ["_whole_table"]
    amount = col(accumulate) if accumulate else lit(0.0)
    group_window = Window.partitionBy(*group_keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_keys, "_slice")
        .agg(count("*").alias("_rows"), F.sum(amount).alias("_sum"))
        .select(
            *group_keys,
            "_slice",
            zeroifnull(F.sum("_rows").over(preceding_window)).alias("_rows_before"),
            zeroifnull(F.sum("_sum").over(preceding_window)).alias("_sum_before"),
            F.sum("_rows").over(unbounded_window).alias("group_rows"),
            F.sum("_sum").over(unbounded_window).alias("group_sum"),
        )
    )
    local_window = Window.partitionBy(*group_keys, "_slice").orderBy(*order_by)
    added_cols = [
        (col("_rows_before") + row_number().over(local_window)).alias("position"),
        "group_rows",
    ]
    if accumulate:
        running_sum = F.sum(amount).over(
            local_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        added_cols += [
            (col("_sum_before") + zeroifnull(running_sum)).alias("sum_before"),
            "group_sum",
        ]
    return lookup_join(
        partitioned, offsets, [*group_keys, "_slice"], null_safe=True
    ).select(*df.columns, *added_cols)


def compute_exact_medians(
    df: DataFrame, group_keys: Sequence[str], value_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per group, with the group size ``group_rows``.

    Spark's built-in exact median buffers all of a group's values in one task. The ``tiebreakers``
    columns distinguish rows with equal values, so duplicates can also be distributed across tasks.
    """
    ranked = with_positions(
        df.select(*group_keys, value_col, *tiebreakers),
        group_keys,
        [value_col, *tiebreakers],
    )
    return (
        ranked.filter("2 * position - group_rows BETWEEN 0 AND 2")
        .groupBy(*group_keys, "group_rows")
        .agg(avg(value_col).alias("median"))
    )
