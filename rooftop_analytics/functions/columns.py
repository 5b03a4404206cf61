"""General-purpose column helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str

RANKING_DECIMALS = 6


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row, regardless of downstream use.

    With a plain projection, the optimizer inlines the expression into every downstream filter and join
    condition. It cannot push those predicates through a generator, even one that yields a single row.
    """
    return explode(array(expr))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def is_positive_finite(value: ColumnOrName) -> Column:
    """Check for a positive, finite value. Spark orders NaN above every number, so ``value > 0`` is not enough."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def desc_rounded(total: ColumnOrName) -> Column:
    """Return the sort order used by all rankings: rounded totals descending, NaN first and nulls last.

    A distributed floating-point sum varies slightly with the order of addition. Rounding lets the
    caller's tie-breakers resolve near-ties, which keeps rankings deterministic.
    """
    return F.round(total, RANKING_DECIMALS).desc_nulls_last()
