"""Column expressions for ZIP codes and survey folder names (``<city>_<state>_<yy>``)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    left,
    length,
    lpad,
    octet_length,
    regexp_extract,
    when,
)

from rooftop_analytics.functions.columns import ColumnOrName, as_column

FIRST_YEAR, LAST_YEAR = 2005, 2014


def padded_zip(zip_code: ColumnOrName = "zip") -> Column:
    """Restore the leading zeros of a ZIP code that was stored as a number. Other values are unchanged."""
    text = as_column(zip_code)
    needs_padding = (octet_length(text) < 5) & text.rlike(r"\A[0-9]+\z")
    return when(needs_padding, lpad(text, 5, "0")).otherwise(text)


def survey_area(folder: ColumnOrName = "folder") -> Column:
    """Strip the ``_<yy>`` suffix from a folder name, leaving the prefix shared by all surveys of a city."""
    return left(as_column(folder), length(folder) - 3)


def folder_year(folder: ColumnOrName = "folder") -> Column:
    """Parse the year (2000 to 2099) from a folder name's ``_<yy>`` suffix, or return null if there is none."""
    return regexp_extract(folder, r"_([0-9]{2})\z", 1).try_cast("int") + 2000


def year_matches_folder(
    first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> Column:
    """Check that ``year`` is in range and ends in the last two characters of ``folder``. Never returns null."""
    suffix_matches = expr("right(CAST(year AS STRING), 2) <=> right(folder, 2)")
    return (
        col("year").isNotNull()
        & col("year").between(first_year, last_year)
        & suffix_matches
    )
