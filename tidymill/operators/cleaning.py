"""Cleaning transformations for raw string columns, each applied as a single projection."""

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column
from tidymill.functions.dates import dashed_date
from tidymill.functions.numbers import money, number, two_decimals
from tidymill.functions.text import clean_schema_name, label, null_if_empty, trimmed


def text_columns(df: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _transform_columns(
    df: DataFrame, columns: Iterable[str] | None, transform: Callable[[Column], Column]
) -> DataFrame:
    names = text_columns(df) if columns is None else columns
    return df.withColumns({name: transform(as_column(name)) for name in names})


def clean_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names. Raise ``ValueError`` if any resulting name is empty or duplicated."""
    names = [clean_schema_name(header) for header in df.columns]
    name_counts = Counter(name.lower() for name in names)
    invalid_headers = [
        header
        for header, name in zip(df.columns, names)
        if not name or name_counts[name.lower()] > 1
    ]
    if invalid_headers:
        raise ValueError(
            f"headers that are empty or collide once cleaned: {invalid_headers}"
        )
    return df.toDF(*names)


def trim_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim the given columns, or all string columns by default."""
    return _transform_columns(df, columns, trimmed)


def trim_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim like :func:`trim_columns`, then convert empty strings to null."""
    return _transform_columns(df, columns, label)


def fill_blanks(
    df: DataFrame, fill_value: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace nulls and empty strings with ``fill_value``."""
    return _transform_columns(
        df, columns, lambda text: F.coalesce(null_if_empty(text), F.lit(fill_value))
    )


def normalize_date_separators(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim date strings and normalize their separators to dashes, without parsing them."""
    return _transform_columns(df, columns, dashed_date)


def parse_money_columns(
    df: DataFrame, columns: Iterable[str], signed: bool = True, float32: bool = False
) -> DataFrame:
    """Parse currency strings into exact amounts; see :func:`tidymill.functions.numbers.money`."""
    return _transform_columns(df, columns, lambda text: money(text, signed, float32))


def parse_numeric_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse plain numeric strings into exact numbers. Invalid values become null."""
    return _transform_columns(df, columns, number)


def format_two_decimals(
    df: DataFrame, columns: Iterable[str], float32: bool = False
) -> DataFrame:
    """Format measures to two decimal places. Rank first, since the strings do not sort numerically."""
    return _transform_columns(df, columns, lambda value: two_decimals(value, float32))
