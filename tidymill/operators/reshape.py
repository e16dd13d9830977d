"""Reshaping between wide, long and delimited formats. These operators do not shuffle unless requested."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import (
    ColumnOrName,
    as_column,
    string_array_literal,
    quoted,
    string_array,
)
from tidymill.plans.shaping import ensure_min_parallelism


def get_value_columns(
    df: DataFrame, start: int = 0, without: Iterable[str] = (), lacking: str = ""
) -> list[str]:
    """Return column names from index ``start`` on, excluding any in ``without`` or containing ``lacking``."""
    excluded = set(without)
    return [
        name
        for name in df.columns[start:]
        if name not in excluded and not (lacking and lacking in name)
    ]


def stack_columns(
    df: DataFrame,
    id_cols: Sequence[ColumnOrName],
    columns: Sequence[str | None],
    deal_out: bool = False,
) -> DataFrame:
    """Explode string columns into one row each, with ``id_cols``, a 0-based ``position`` and ``value``.

    ``DataFrame.unpivot`` plans one projection per column, which is several times slower with
    hundreds of columns. Packing them into one array first keeps everything after the scan narrow
    enough for whole-stage code generation. With ``deal_out``, a scan with too few splits is
    repartitioned across all cores after packing, while rows are narrow and not yet exploded.
    """
    packed = df.select(*map(as_column, id_cols), string_array(columns).alias("_values"))
    packed = ensure_min_parallelism(packed) if deal_out else packed
    return packed.select("*", F.posexplode("_values").alias("position", "value")).drop(
        "_values"
    )


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    drop_nulls: bool = False,
) -> DataFrame:
    """Unpivot string columns to long format, with column names in ``name_col`` and values in ``value_col``."""
    stacked = stack_columns(
        df, [F.struct(*map(as_column, id_cols)).alias("kept")], columns
    )
    if drop_nulls:
        stacked = stacked.filter(F.col("value").isNotNull())
    return stacked.select(
        "kept.*",
        string_array_literal(columns)[F.col("position")].alias(name_col),
        F.col("value").alias(value_col),
    )


def tagged_values(columns: Sequence[str], separator: str = ":") -> Column:
    """Build an array of ``name:value`` strings for the given columns, preserving nulls."""
    prefixes = string_array_literal(name + separator for name in columns)
    # concat already propagates nulls, but wide tables are mostly null and the null check is much cheaper.
    return F.zip_with(
        prefixes,
        string_array(columns),
        lambda prefix, value: F.when(value.isNotNull(), F.concat(prefix, value)),
    )


def tag_with_column_name(
    df: DataFrame, columns: Sequence[str], separator: str = ":"
) -> DataFrame:
    """Prefix each value in the given columns with its column name, preserving nulls."""
    tagged_exprs = {
        name: f"_tagged[{position}] AS {quoted(name)}"
        for position, name in enumerate(columns)
    }
    select_exprs = [tagged_exprs.get(name, quoted(name)) for name in df.columns]
    return df.withColumn("_tagged", tagged_values(columns, separator)).selectExpr(
        *select_exprs
    )


def pack_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    output_col: str,
    separator: str = ",",
) -> DataFrame:
    """Return ``id_cols`` and the non-null values of ``columns`` as one delimited string, without escaping."""
    return df.select(
        *map(as_column, id_cols),
        F.array_join(string_array(columns), separator).alias(output_col),
    )


def _split_column(column: str, separator: str) -> Column:
    escaped_separator = "".join(
        char if char.isalnum() else "\\" + char for char in separator
    )
    return F.split(as_column(column), escaped_separator)


def split_to_rows(df: DataFrame, column: str, separator: str) -> DataFrame:
    """Explode a delimited column into one row per ``piece``, including empty ones, with a 1-based ``piece_no``."""
    exploded = df.select(
        "*", F.posexplode(_split_column(column, separator)).alias("piece_no", "piece")
    )
    return exploded.drop(column).withColumn("piece_no", F.col("piece_no") + 1)


def split_to_columns(
    df: DataFrame, column: str, separator: str, output_cols: Sequence[str]
) -> DataFrame:
    """Split a delimited column into ``output_cols``. Missing fields are null and extra fields are dropped."""
    fields = _split_column(column, separator)
    other_cols = map(as_column, get_value_columns(df, without=[column]))
    return df.select(
        *other_cols,
        *(
            F.get(fields, position).alias(name)
            for position, name in enumerate(output_cols)
        ),
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by position, keeping duplicates, with each one's key in a leading ``tag_col`` column."""
    return reduce(
        DataFrame.union,
        (df.select(F.lit(key).alias(tag_col), "*") for key, df in dfs.items()),
    )
