"""Encoding for partition values that are unsafe as directory names, such as long free text in a year column.

Such a value is replaced with a hash, and the original is stored in an additional data column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column

# Escaping can triple a value's length, and file systems limit names to 255 bytes.
_MAX_VALUE_BYTES = 64
# Spark reads the Hive default partition as null, a leading "~" marks an encoded value, and NUL is invalid in paths.
_RESERVED_PATTERN = r"\A__HIVE_DEFAULT_PARTITION__\z|\A~|\x00"
# Cleaned headers never contain parentheses, so this name cannot collide with an input column.
_FULL_TEXT_COLUMN_TEMPLATE = "{} (in full)"


def encode_partition_value(value: Column) -> Column:
    """Return the value unchanged if it is safe as a directory name, otherwise its hash prefixed with ``~``."""
    return F.when(
        _needs_encoding(value), F.concat(F.lit("~"), F.sha2(value, 256))
    ).otherwise(value)


def encode_partition_columns(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Encode string partition columns for storage, keeping the originals of hashed values in additional columns."""
    encoded_columns = {}
    for name, full_text_column in full_text_columns(df.dtypes, partition_by).items():
        value = as_column(name)
        encoded_columns |= {
            name: encode_partition_value(value),
            full_text_column: F.when(_needs_encoding(value), value),
        }
    return df.withColumns(encoded_columns) if encoded_columns else df


def decode_partition_columns(df: DataFrame) -> DataFrame:
    """Restore the original partition values. For partition pruning, filter before this step."""
    column_names = set(df.columns)
    column_map = {
        name: _FULL_TEXT_COLUMN_TEMPLATE.format(name)
        for name in df.columns
        if _FULL_TEXT_COLUMN_TEMPLATE.format(name) in column_names
    }
    decoded_columns = {
        name: F.coalesce(as_column(full_text_column), as_column(name))
        for name, full_text_column in column_map.items()
    }
    return (
        df.withColumns(decoded_columns).drop(*column_map.values()) if column_map else df
    )


def full_text_columns(
    dtypes: Sequence[tuple[str, str]], partition_by: Sequence[str]
) -> dict[str, str]:
    """Map each string partition column to the column that stores the originals of its hashed values."""
    partition_keys = {name.lower() for name in partition_by}
    return {
        name: _FULL_TEXT_COLUMN_TEMPLATE.format(name)
        for name, dtype in dtypes
        if name.lower() in partition_keys and dtype == "string"
    }


def _needs_encoding(value: Column) -> Column:
    return (F.octet_length(value) > _MAX_VALUE_BYTES) | value.rlike(_RESERVED_PATTERN)
