"""Geohash encoding and conversion between geohash strings and grid indices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    conv,
    greatest,
    lit,
    lpad,
    regexp_replace,
    shiftleft,
    translate,
    when,
)

from rooftop_analytics.functions.columns import ColumnOrName, as_column
from rooftop_analytics.functions.sphere import is_valid_point

DEFAULT_PRECISION = 4
MAX_PRECISION = 12

# The standard geohash alphabet, and the digits that Spark's conv() uses for base 32.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


class GeohashGrid:
    """The geohash grid at a given precision. Rows are indexed from the south pole, columns from longitude -180."""

    def __init__(self, precision: int = DEFAULT_PRECISION):
        if not 1 <= precision <= MAX_PRECISION:
            raise ValueError(
                f"precision must be from 1 to {MAX_PRECISION}, not {precision}"
            )
        self.precision = precision
        self.n_rows = 2 ** (5 * precision // 2)
        self.n_columns = 2 ** ((5 * precision + 1) // 2)
        # Bits are interleaved starting with longitude, so the last one is a latitude bit at even precisions.
        self._row_shift, self._column_shift = (1, 0) if precision % 2 else (0, 1)

    def row(self, latitude: ColumnOrName = "latitude") -> Column:
        return _interval_index(as_column(latitude), 180, self.n_rows)

    def column(self, longitude: ColumnOrName = "longitude") -> Column:
        return _interval_index(as_column(longitude), 360, self.n_columns)

    def name(self, row: ColumnOrName, column: ColumnOrName) -> Column:
        """Encode a grid row and column as a geohash string."""
        morton_code = _spread_bits(row, self._row_shift) + _spread_bits(
            column, self._column_shift
        )
        digits = lpad(conv(morton_code.cast("string"), 10, 32), self.precision, "0")
        return translate(digits, _BASE_32_DIGITS, ALPHABET)

    def row_of(self, cell: ColumnOrName = "geohash") -> Column:
        return self._every_other_bit(cell, self._row_shift)

    def column_of(self, cell: ColumnOrName = "geohash") -> Column:
        return self._every_other_bit(cell, self._column_shift)

    def _every_other_bit(self, cell: ColumnOrName, shift: int) -> Column:
        bits = lpad(
            conv(translate(cell, ALPHABET, _BASE_32_DIGITS), 32, 2),
            5 * MAX_PRECISION,
            "0",
        )
        return conv(
            regexp_replace(bits, "(.)." if shift else ".(.)", "$1"), 2, 10
        ).cast("long")


def geohash(
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
    precision: int = DEFAULT_PRECISION,
) -> Column:
    """Return a point's geohash, or null if it is invalid. Boundary points map to the cell to the south or west."""
    grid = GeohashGrid(precision)
    return when(
        is_valid_point(latitude, longitude),
        grid.name(grid.row(latitude), grid.column(longitude)),
    )


def _interval_index(degrees: Column, span: int, n_intervals: int) -> Column:
    # Divide before shifting the origin to preserve floating-point precision at cell boundaries.
    return greatest(
        ceil(degrees / (span / n_intervals)) + (n_intervals // 2 - 1), lit(0)
    )


def _spread_bits(value: ColumnOrName, shift: int) -> Column:
    """Move bit ``i`` to bit ``2 * i + shift`` by parsing the binary digits as base 4."""
    return shiftleft(conv(F.bin(value), 4, 10).cast("long"), shift)
