"""Helpers for referencing dynamically named columns and building very wide expressions efficiently."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string to the top-level column with that exact name."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def string_array(names: Iterable[str | None]) -> Column:
    """Build an array from the named string columns, with a null element for each ``None``.

    The array is sent to the JVM as a single expression, because one call per column takes seconds
    on a table with a thousand columns.
    """
    elements = ", ".join("NULL" if name is None else quoted(name) for name in names)
    return F.expr(f"CAST(array({elements}) AS array<string>)")


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Build a constant string array from a single JSON value that the optimizer folds into a literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def size_or_zero(array: ColumnOrName) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(as_column(array)), F.lit(0))


def is_true(flag: ColumnOrName) -> Column:
    """Check whether a nullable flag is true, treating null as false."""
    return as_column(flag).eqNullSafe(True)
