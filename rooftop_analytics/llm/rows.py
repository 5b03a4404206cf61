"""Helpers that isolate input columns from an operator's working columns to avoid name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct


def sanitise_text(column: str) -> Column:
    """Normalise a text column for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def nest_columns(
    df: DataFrame, columns: Sequence[str] | None = None, /, **working_cols: Column
) -> DataFrame:
    """Nest ``columns`` (default: all) in a ``row`` struct so their names cannot collide with ``working_cols``."""
    row = struct(*(columns or ["*"])).alias("row")
    return df.select(
        row, *(column.alias(name) for name, column in working_cols.items())
    )


def unnest_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns nested by ``nest_columns`` and append ``extra_cols``, replacing any with the same name."""
    replaced_cols = {name.lower() for name in extra_cols}
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column with the same name."""
    expanded = nest_columns(df, result=struct_col).select("row", "result.*")
    return unnest_columns(expanded, *expanded.columns[1:])
