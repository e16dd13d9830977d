"""Parse dates and months from raw text.

Months are represented internally as an *index*, ``year * 12 + month - 1``. It takes four bytes in a
shuffle, and consecutive months differ by one, even across year boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column
from tidymill.functions.text import matches_pattern, label, trimmed

YEAR = "(?:19|20)[0-9]{2}"
MONTH_PATTERN = "1[0-2]|0?[1-9]"


def dashed_date(text: ColumnOrName) -> Column:
    """Trim a date string and replace ``/`` with ``-``, without parsing, zero-padding or validating it."""
    return F.replace(trimmed(text), F.lit("/"), F.lit("-"))


def calendar_day(text: ColumnOrName) -> Column:
    """Parse a year-first date such as ``2022/3/7`` or ``2022-03-07``, returning null if invalid."""
    return F.when(
        matches_pattern(text, YEAR + "(?:[-/][0-9]{1,2}){2}"),
        dashed_date(text).try_cast("date"),
    )


def raw_month_key(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Concatenate the raw year and month, skipping blanks. ``2022-3``, ``2022-03`` and ``2022`` are distinct keys."""
    return F.concat_ws("-", label(year), label(month))


def _to_month_index(year: Column, month: Column) -> Column:
    return year.try_cast("int") * 12 + month.try_cast("int") - 1


def calendar_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Convert a year (1900 to 2099) and month number to a month index, returning null if invalid."""
    return F.when(
        matches_pattern(year, YEAR) & matches_pattern(month, MONTH_PATTERN),
        _to_month_index(as_column(year), as_column(month)),
    )


def parse_month_prefix(text: ColumnOrName) -> Column:
    """Parse a month index from the start of a string such as ``2023-04-05 13:22``, returning null if invalid."""
    text = trimmed(text)
    return F.when(
        text.rlike(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])-"),
        _to_month_index(text.substr(1, 4), text.substr(6, 2)),
    )


def date_to_month_index(date: ColumnOrName) -> Column:
    """Return the month index of a date or timestamp."""
    return _to_month_index(F.year(as_column(date)), F.month(as_column(date)))


def month_index(year_month: str) -> int:
    """Convert a parameter string such as ``2023-06`` to a month index."""
    year, month = map(int, year_month.split("-"))
    if not 1 <= month <= 12:
        raise ValueError(f"{year_month!r} is no calendar month")
    return year * 12 + month - 1


def month_index_to_year(index: ColumnOrName) -> Column:
    """Return the year of a month index."""
    return (as_column(index) / 12).cast("int")


def format_month(index: ColumnOrName) -> Column:
    """Format a month index as a string such as ``2022-03``."""
    year = month_index_to_year(index)
    month = as_column(index) % 12 + 1
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )


def month_end(index: ColumnOrName) -> Column:
    """Return the last day of the month for a month index."""
    return F.last_day(
        F.make_date(month_index_to_year(index), as_column(index) % 12 + 1, F.lit(1))
    )


def previous_period_value(
    value: ColumnOrName, partition_cols: Sequence[str], period_col: str
) -> Column:
    """Return the group's value for the previous month index or year, or null if that period has no row."""
    window = Window.partitionBy(*partition_cols).orderBy(period_col)
    return F.when(
        F.lag(period_col).over(window) == F.col(period_col) - 1,
        F.lag(as_column(value)).over(window),
    )
