"""Unpivot wide responses to long format in a single scan: one row per response, brand and attribute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidymill.functions.columns import as_column
from tidymill.operators.cleaning import fill_blanks
from tidymill.operators.joins import lookup_join
from tidymill.operators.reshape import stack_columns, unpivot
from tidymill.sources.files import FAST_GZIP_OPTIONS, read_csv, write_csv
from tidymill.surveys.questionnaire import (
    ID_COLUMNS,
    Questionnaire,
    answer_columns,
    id_columns,
    mapping_cells,
)


def select_mapped_columns(
    responses: DataFrame, questionnaire: Questionnaire, ids: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Select the ID columns and the answer columns referenced by the mapping sheet."""
    return responses.select(*map(as_column, [*ids, *questionnaire.questions]))


def to_long(
    responses: DataFrame,
    questionnaire: Questionnaire,
    ids: Sequence[str] = ID_COLUMNS,
    filler: str | None = None,
) -> DataFrame:
    """Return ``ids``, ``brand``, ``attribute`` and ``value`` for every response and mapped cell, answered or not.

    Answer values are preserved as is. If ``filler`` is set, it replaces blank IDs and answers.
    Also supports streaming DataFrames.
    """
    stacked = stack_columns(responses, ids, questionnaire.questions, deal_out=True)
    long_df = questionnaire.labelled(stacked).select(
        *map(as_column, ids), "brand", "attribute", "value"
    )
    return long_df if filler is None else fill_blanks(long_df, filler, [*ids, "value"])


def long_from_csv(
    spark: SparkSession,
    responses_path: str,
    mapping_path: str,
    ids: Sequence[str] | None = None,
    filler: str | None = None,
    **csv_options,
) -> DataFrame:
    """Read a response export and a mapping sheet from CSV and apply :func:`to_long`.

    Question codes with no matching column are logged.
    ``ids`` defaults to the response ID and end date columns, under either their stored or exported names.
    ``csv_options`` apply to both inputs; ``multiline=False`` lets Spark split an export across tasks.
    """
    responses = read_csv(spark, responses_path, **csv_options)
    ids = id_columns(responses) if ids is None else ids
    questionnaire = Questionnaire.resolve(
        read_csv(spark, mapping_path, **csv_options), responses, ids
    )
    return to_long(responses, questionnaire, ids, filler)


def export_long(
    spark: SparkSession,
    responses_path: str,
    mapping_path: str,
    output_path: str,
    ids: Sequence[str] | None = None,
    filler: str | None = None,
    **csv_options,
) -> None:
    """Write the result of :func:`long_from_csv` to a CSV directory with headers, using the input dialect.

    Fails if ``output_path`` already exists. Every row repeats its IDs and labels, making the output many
    times larger than the input, so files are gzipped unless ``compression`` specifies another codec or ``none``.
    """
    long_df = long_from_csv(
        spark, responses_path, mapping_path, ids, filler, **csv_options
    )
    write_csv(long_df, output_path, **{**FAST_GZIP_OPTIONS, **csv_options})


def answers(responses: DataFrame, given_only: bool = True) -> DataFrame:
    """Unpivot all answer columns, mapped or not, into ``row_id``, ``question`` and ``value``."""
    return unpivot(
        responses,
        ["row_id"],
        answer_columns(responses),
        "question",
        "value",
        drop_nulls=given_only,
    )


def with_labels(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left join the mapping cells on ``question`` to add ``attribute`` and ``brand``; unmatched rows get nulls."""
    return lookup_join(
        df, mapping_cells(mapping, drop_blanks=True), ["question"], "left"
    )
