"""Operations on time series stored as one sample array per site and year. Indices are zero-based."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_remove,
    coalesce,
    concat,
    dayofyear,
    expr,
    flatten,
    get,
    last_day,
    lit,
    make_date,
    pmod,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from rooftop_analytics.functions.columns import ColumnOrName, as_column

MAX_DAILY_GHI = 10_000.0

# Dates are stored as 32-bit day counts, which cover about this many years in either direction.
_MAX_DATE_YEAR = 5_800_000


def is_plausible(daily_ghi: ColumnOrName) -> Column:
    """Check that a daily irradiance in Wh/m2 is physically possible."""
    return as_column(daily_ghi).between(0.0, MAX_DAILY_GHI)


def is_flawless(samples: ColumnOrName, scale_factor: ColumnOrName) -> Column:
    """Return true if all raw samples are non-null and plausible. Much faster than testing each in a lambda."""
    # array_contains returns null instead of false if the value is absent and the array contains a null.
    has_no_nulls = ~array_contains(samples, lit(-1).cast("short"))
    return (
        has_no_nulls
        & (array_min(samples) >= 0)
        & is_plausible(array_max(samples) / as_column(scale_factor))
    )


def first_of_year(year: ColumnOrName = "year") -> Column:
    """Return January 1, the date of sample 0, or null if the year is outside the supported date range."""
    return when(
        as_column(year).between(-_MAX_DATE_YEAR, _MAX_DATE_YEAR),
        make_date(year, lit(1), lit(1)),
    )


def first_of_month(month: ColumnOrName, year: ColumnOrName = "year") -> Column:
    """Return the first of the month, mapping any ``year`` into 2000-2399 (the calendar repeats every 400 years)."""
    return make_date(2000 + pmod(year, lit(400)), month, lit(1))


def days_in_year(year: ColumnOrName = "year") -> Column:
    return dayofyear(last_day(first_of_month(lit(12), year)))


def total(values: ColumnOrName, zero: int | float = 0) -> Column:
    """Sum an array that contains no nulls. The result is a double if ``zero`` is a float, otherwise a long."""
    initial_value = lit(zero).cast("double" if isinstance(zero, float) else "long")
    return aggregate(values, initial_value, lambda acc, x: acc + x)


def block_sum(samples: str, length: int, start: str = "0") -> Column:
    """Sum up to ``length`` 16-bit samples from index ``start``, skipping nulls.

    The sum is unrolled so that Spark can use codegen; ``aggregate`` is interpreted per element.
    """
    return expr(
        " + ".join(f"coalesce(get({samples}, {start} + {i}), 0)" for i in range(length))
    )


def block_count(samples: str, length: int, start: str = "0") -> Column:
    """Count the non-null samples in the range that ``block_sum`` covers."""
    return expr(
        " + ".join(
            f"int(get({samples}, {start} + {i}) IS NOT NULL)" for i in range(length)
        )
    )


def positions_where(
    samples: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Return the indices of the samples that satisfy ``predicate``, in ascending order."""
    return array_remove(
        transform(samples, lambda sample, i: when(predicate(sample), i).otherwise(-1)),
        -1,
    )


def runs(positions: ColumnOrName) -> Column:
    """Group ascending indices into maximal consecutive runs, returned as ``array<struct<start, length>>``."""

    def find_runs(indices: Column) -> Column:
        starts = F.filter(
            indices, lambda pos, i: ~get(indices, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            indices, lambda pos, i: ~get(indices, i + 1).eqNullSafe(pos + 1)
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(
                start.alias("start"), (end - start + 1).alias("length")
            ),
        )

    return bind(positions, find_runs)


def splice(samples: ColumnOrName, patches: ColumnOrName) -> Column:
    """Overwrite ``samples`` with sorted, non-overlapping ``array<struct<start, values>>`` patches in linear time."""

    def apply_edits(base: Column, edits: Column) -> Column:
        def get_end_offset(i: Column) -> Column:
            edit = get(edits, i)
            return coalesce(edit["start"] + size(edit["values"]), lit(0))

        def build_segment(edit: Column, i: Column) -> Column:
            start = get_end_offset(i - 1)
            return concat(
                F.slice(base, start + 1, edit["start"] - start), edit["values"]
            )

        tail = F.slice(base, get_end_offset(size(edits) - 1) + 1, size(base))
        return concat(flatten(transform(edits, build_segment)), tail)

    return bind(
        samples, lambda base: bind(patches, lambda edits: apply_edits(base, edits))
    )


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda x: func(x))[0]
