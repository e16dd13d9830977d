"""Parse records and fields from CSV text stored in a column.

Spark's CSV reader only accepts files, and ``from_csv`` parses a single record with a fixed schema.
These expressions handle headers and whole files delivered as rows. Fields are comma-separated and may
be double-quoted, with embedded quotes doubled. An unquoted line break ends a record.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column
from tidymill.functions.text import null_if_empty

# Possessive quantifiers never backtrack, so matching uses constant stack space for fields of any length.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def header_record(csv_text: ColumnOrName) -> Column:
    """Return the first record, or null if there is none. Empty lines are skipped."""
    return null_if_empty(F.regexp_extract(as_column(csv_text), _RECORD_PATTERN, 0))


def data_records(csv_text: ColumnOrName) -> Column:
    """Return an array of all records after the header."""
    csv_text = as_column(csv_text)
    return F.slice(
        F.regexp_extract_all(csv_text, F.lit(_RECORD_PATTERN), 0),
        2,
        F.octet_length(csv_text),
    )


def _extract_raw_fields(
    record: ColumnOrName, separator: str = ",", escape: str = '"'
) -> Column:
    separator_pattern = re.escape(separator)
    escape_pattern = re.escape(escape)
    quoted_pattern = (
        '(?:"[^"]*+")*+'
        if escape == '"'
        else f'(?:"(?:[^"{escape_pattern}]|{escape_pattern}.)*+")?+'
    )
    field_pattern = (
        rf"(?s)({quoted_pattern}[^{separator_pattern}\r\n]*+){separator_pattern}"
    )
    return F.regexp_extract_all(
        F.concat(as_column(record), F.lit(separator)), F.lit(field_pattern), 1
    )


def field_count(record: ColumnOrName) -> Column:
    """Count the fields in a record, including empty ones."""
    return F.size(_extract_raw_fields(record))


def fields(record: ColumnOrName) -> Column:
    """Parse a record into an array of unquoted fields, preserving surrounding whitespace."""
    return parse_fields_with_dialect(record, ",", '"')


def parse_fields_with_dialect(
    record: ColumnOrName, separator: str, escape: str
) -> Column:
    """Parse a record like :func:`fields`, with a custom separator and quote escape character."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.regexp_replace(
            inner, f'{re.escape(escape)}(["{re.escape(escape)}])', "$1"
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    return F.transform(_extract_raw_fields(record, separator, escape), unquote)
