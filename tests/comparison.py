"""Helpers for comparing tables, ignoring row order and small floating-point differences."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rooftop_analytics.sources.tables import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def nullify_non_finite(table: pa.Table) -> pa.Table:
    """Replace NaN and infinity in float64 columns with null, to match a database that cannot store them."""
    columns = [
        pc.if_else(pc.is_finite(c), c, None) if c.type == pa.float64() else c
        for c in table.columns
    ]
    return pa.table(columns, table.column_names)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    differences = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _values_match(a, b)
    ]
    assert not differences and len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows against {len(expected_rows)} expected, of which {len(differences)} differ: {differences[:3]}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return str(data_type).removeprefix("large_").removesuffix("_view").split("[")[0]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    column_order = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.10g}"))
    return (0,) if value is None else (1, value)


def _values_match(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return a == b or (len(a) == len(b) and all(map(_values_match, a, b)))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
