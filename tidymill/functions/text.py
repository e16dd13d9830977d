"""String helpers for trimming, normalizing labels and headers, and tokenizing."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column

# Padding covers U+0000 to U+0020 (control characters and space). Non-breaking spaces are not trimmed.
PADDING_CHARS = "".join(map(chr, range(0x21)))
PADDING_PATTERN = r"[\x00-\x20]"

# A header annotation starts at the first ASCII or full-width opening parenthesis.
HEADER_ANNOTATION_PATTERN = "(?s)[(（].*"


def _is_nonempty_trimmed(text: Column) -> Column:
    """Check whether text is non-empty and already trimmed. Two byte comparisons are far cheaper than trimming."""
    return (text >= "!") & (F.substring(text.cast("binary"), -1, 1) > b" ")


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing padding."""
    text = as_column(text)
    return F.when(_is_nonempty_trimmed(text), text).otherwise(
        F.btrim(text, F.lit(PADDING_CHARS))
    )


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def label(text: ColumnOrName) -> Column:
    """Trim text, returning null if the result is empty. Case is preserved."""
    text = as_column(text)
    return F.when(_is_nonempty_trimmed(text), text).otherwise(
        null_if_empty(F.btrim(text, F.lit(PADDING_CHARS)))
    )


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether text fully matches a regular expression, ignoring leading and trailing padding."""
    return as_column(text).rlike(
        rf"\A{PADDING_PATTERN}*+(?:{pattern}){PADDING_PATTERN}*+\z"
    )


def cleaned_name(header: ColumnOrName) -> Column:
    """A header as a column name: ``' Units Sold (pcs) '`` becomes ``'Units_Sold'``."""
    return F.translate(
        F.btrim(
            F.regexp_replace(as_column(header), HEADER_ANNOTATION_PATTERN, ""),
            F.lit(PADDING_CHARS),
        ),
        " ",
        "_",
    )


def clean_schema_name(header: str) -> str:
    """Normalize a schema field name using the same rules as :func:`cleaned_name`."""
    return (
        re.sub(HEADER_ANNOTATION_PATTERN, "", header)
        .strip(PADDING_CHARS)
        .replace(" ", "_")
    )


def tokens(line: ColumnOrName) -> Column:
    """Split a line on single spaces, keeping leading and interior empty tokens but dropping trailing ones.

    An empty line yields one empty token. A line of only spaces has no tokens and yields null.
    """
    line = as_column(line)
    stripped = F.rtrim(line)
    return F.when((stripped != "") | (line == ""), F.split(stripped, " "))


def words(text: ColumnOrName, separator: str = " ") -> Column:
    """Split text on the ``separator`` pattern and drop empty tokens."""
    return F.array_remove(F.split(as_column(text), separator), "")
