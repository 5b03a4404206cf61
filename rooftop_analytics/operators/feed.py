"""Validate individual feed readings and upsert them into the yearly matrices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, expr, lit, when, zeroifnull

from rooftop_analytics.functions import series
from rooftop_analytics.operators import irradiance
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import checkpoint_with_metrics


def with_rejection_reason(
    readings: DataFrame, sites: DataFrame, files: DataFrame
) -> DataFrame:
    """Add ``reason``: the first validation check a reading fails, or null if it is valid."""
    reason = expr("""
        CASE
            WHEN is_known IS NULL THEN 'unknown_site'
            WHEN n_steps IS NULL THEN 'unknown_year'
            WHEN step < 0 OR step >= n_steps THEN 'step_out_of_range'
            WHEN ghi_raw NOT BETWEEN -32768 AND 32767 THEN 'value_out_of_range'
        END
    """)
    flagged = lookup_join(
        readings, sites.select("site_id", lit(True).alias("is_known")), ["site_id"]
    )
    return irradiance.with_year_length(flagged, files).select(
        *readings.columns, reason.alias("reason")
    )


def merge_samples(
    matrix: DataFrame, valid_readings: DataFrame, files: DataFrame
) -> DataFrame:
    """Upsert the latest valid reading for each site, year and step into the matrix.

    ``change`` is ``kept``, ``updated`` or ``inserted``, and ``n_applied`` counts the steps written.
    A null reading clears the stored sample. The matrix is not shuffled if the updates fit in a broadcast.
    """
    join_keys = ["site_id", "year"]
    patches = (
        valid_readings.groupBy(*join_keys, "step")
        .agg(
            expr("array(smallint(max(struct(received_at, ghi_raw)).ghi_raw)) AS values")
        )
        .groupBy(*join_keys)
        .agg(expr("sort_array(collect_list(struct(step AS start, values))) AS patches"))
    )
    updates = checkpoint_with_metrics(irradiance.with_year_length(patches, files))
    existing_rows = matrix.select(*join_keys, "ghi_raw").join(
        updates.for_join(), join_keys, "left"
    )
    new_rows = updates.frame.join(matrix.select(*join_keys), join_keys, "left_anti")
    padded_series = expr("""
        concat(
            coalesce(ghi_raw, array()),
            array_repeat(smallint(NULL), n_steps - coalesce(array_size(ghi_raw), 0)))
    """)
    is_unchanged = col("patches").isNull()
    return existing_rows.unionByName(new_rows, allowMissingColumns=True).select(
        *join_keys,
        when(is_unchanged, col("ghi_raw"))
        .otherwise(series.splice(padded_series, "patches"))
        .alias("ghi_raw"),
        when(is_unchanged, "kept")
        .otherwise(expr("nvl2(ghi_raw, 'updated', 'inserted')"))
        .alias("change"),
        zeroifnull(array_size("patches")).alias("n_applied"),
    )
