"""Validate and parse sales CSV files whose headers can differ from file to file.

Files are read from a folder with Spark's CSV reader, or from a DataFrame with each file's text in ``body``.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.finance.records import FIELDS, PARTITION_FIELDS
from tidymill.functions.columns import string_array_literal, size_or_zero, quoted
from tidymill.functions.csv_text import (
    data_records,
    field_count,
    fields,
    parse_fields_with_dialect,
    header_record,
)
from tidymill.functions.text import cleaned_name, trimmed
from tidymill.operators.cleaning import normalize_date_separators, trim_to_null
from tidymill.operators.joins import lookup_join
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import prevent_filter_pushdown
from tidymill.sources.files import read_csv_headers, read_csv_records

logger = logging.getLogger(__name__)

REQUIRED_FIELDS = tuple(name for name in FIELDS if name not in ("segment", "remark"))

# Map column that holds a file's extra columns, keyed by name, when the target table has a fixed schema.
OTHER_COLUMNS = "other_columns"


def _parse_raw_header() -> Column:
    return fields(header_record("body"))


def _normalize_header_names(raw_names: Column | str) -> Column:
    """Clean and lowercase header names for matching."""
    return F.transform(raw_names, lambda name: F.lower(cleaned_name(name)))


def with_header_status(files: DataFrame, raw_names: Column | None = None) -> DataFrame:
    """Add each file's ``status`` and cleaned column names, as ``spellings`` (original case) and ``names`` (lowercase).

    The status is ``empty`` if the file has no header or data, ``bad_header`` if a name is empty or duplicated,
    ``missing_columns`` if a required column is absent, and ``ok`` for a valid file.
    """
    names = F.col("names")
    status = (
        F.when(names.isNull(), "empty")
        .when(
            F.array_contains(names, "")
            | (F.size(F.array_distinct(names)) < F.size(names)),
            "bad_header",
        )
        .when(
            F.size(F.array_except(string_array_literal(REQUIRED_FIELDS), names)) > 0,
            "missing_columns",
        )
        .otherwise("ok")
    )
    cleaned_df = files.withColumn(
        "spellings",
        F.transform(
            _parse_raw_header() if raw_names is None else raw_names, cleaned_name
        ),
    )
    normalized_df = cleaned_df.withColumn(
        "names", F.transform("spellings", lambda name: F.lower(name))
    )
    return prevent_filter_pushdown(normalized_df).withColumn("status", status)


def extract_header_fields(files: DataFrame) -> DataFrame:
    """Return each header field with its cleaned name, flagging ``empty`` or ``repeated`` names in ``problem``."""
    headers = files.select("file_id", _parse_raw_header().alias("raw_names"))
    headers = prevent_filter_pushdown(
        headers.withColumn("names", _normalize_header_names("raw_names"))
    )
    name = F.col("names")[F.col("position")]
    is_duplicate = F.size("names") - F.size(F.array_remove("names", name)) > 1
    return headers.select(
        "file_id", "names", F.posexplode("raw_names").alias("position", "raw_name")
    ).select(
        "file_id",
        (F.col("position") + 1).alias("field_no"),
        "raw_name",
        cleaned_name("raw_name").alias("cleaned_name"),
        F.when(name == "", "empty").when(is_duplicate, "repeated").alias("problem"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, record count and counts of records with too few or too many fields.

    For a duplicate file, ``copy_of`` is the lowest file ID with the same content.
    """
    field_counts = F.transform(data_records("body"), field_count)
    file_metadata = with_header_status(files).select(
        "file_id",
        "status",
        F.size("names").alias("width"),
        field_counts.alias("widths"),
        F.sha2("body", 256).alias("digest"),
    )
    file_stats = materialize(
        file_metadata.select(
            "file_id",
            "status",
            size_or_zero("widths").cast("long").alias("n_records"),
            size_or_zero(F.filter("widths", lambda n: n < F.col("width")))
            .cast("long")
            .alias("n_short"),
            size_or_zero(F.filter("widths", lambda n: n > F.col("width")))
            .cast("long")
            .alias("n_long"),
            "digest",
        )
    )
    duplicates = (
        file_stats.groupBy("digest")
        .agg(F.min("file_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return lookup_join(file_stats, duplicates.drop("n"), ["digest"], "left").select(
        "file_id",
        "status",
        "n_records",
        "n_short",
        "n_long",
        F.nullif("first_id", "file_id").alias("copy_of"),
    )


class SalesFiles(NamedTuple):
    """A batch of sales files, read from either a folder or a DataFrame."""

    headers: DataFrame
    """Materialized DataFrame with the header status of each file."""
    records: Callable[[Sequence[str]], DataFrame]
    """Return the given columns of the records in valid files, cleaned as in :func:`clean_records`."""


def sales_files_from_rows(files: DataFrame) -> SalesFiles:
    """Build a batch from a DataFrame with each file's text in ``body``."""
    headers = materialize(with_header_status(files).drop("body"))
    return SalesFiles(headers, lambda columns: clean_records(files, columns=columns))


def sales_files_from_folder(
    spark: SparkSession, folder: str, **csv_options
) -> SalesFiles:
    """Build a batch from the files under ``folder``.

    ``csv_options``, such as ``sep`` or ``escape``, are passed to Spark's CSV reader.
    """
    header = F.btrim("header", F.lit("\r\n"))
    raw_names = parse_fields_with_dialect(
        header, csv_options.get("sep", ","), csv_options.get("escape", '"')
    )
    headers = materialize(
        with_header_status(
            read_csv_headers(spark, folder, **csv_options), raw_names
        ).drop("header")
    )

    def read_records(columns: Sequence[str]) -> DataFrame:
        valid_files = headers.filter(F.col("status") == "ok")
        raw_df = read_csv_records(
            spark,
            folder,
            valid_files.agg(F.max(F.size("names"))).first()[0] or 1,
            **csv_options,
        )
        layouts = valid_files.select(
            "file_name", _column_positions(columns).alias("positions")
        )
        return _normalize_records(
            lookup_join(raw_df, layouts, ["file_name"], stored=True), columns
        )

    return SalesFiles(headers, read_records)


def get_rejected_files(headers: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with the reason in ``status``."""
    return headers.filter(F.col("status") != "ok").drop("body", "spellings")


def report_rejected_files(
    headers: DataFrame, report_folder: str | None = None
) -> DataFrame:
    """Return the rejected files, logging their count per status and appending them to ``report_folder`` if given."""
    rejected_files = get_rejected_files(headers)
    for status, count, example in (
        rejected_files.groupBy("status").agg(F.count("*"), F.min("file_name")).collect()
    ):
        logger.warning(
            "left out %d sales file(s) as %s, among them %s", count, status, example
        )
    if report_folder:
        rejected_files.write.mode("append").parquet(report_folder)
    return rejected_files


def get_column_lineage(headers: DataFrame) -> DataFrame:
    """Return each column ``name`` in the valid files with its file count (``n_files``) and first occurrence.

    The ``first`` struct identifies the earliest file and holds the column's ``position`` and ``spelling`` in it.
    Files are ordered by whichever of ``received_at``, ``file_id`` and ``file_name`` are present.
    """
    order_cols = [
        name
        for name in ("received_at", "file_id", "file_name")
        if name in headers.columns
    ]
    valid_files = headers.filter(F.col("status") == "ok")
    occurrences = valid_files.select(
        *order_cols, F.posexplode("spellings").alias("position", "spelling")
    )
    first_seen = F.min(F.struct(*occurrences.columns)).alias("first")
    return occurrences.groupBy(F.lower("spelling").alias("name")).agg(
        F.count("*").alias("n_files"), first_seen
    )


def get_table_columns(headers: DataFrame) -> list[str]:
    """Return all column names in the valid files, with the order and casing of their first occurrence."""
    return [
        first_seen.spelling
        for first_seen in sorted(
            row.first for row in get_column_lineage(headers).collect()
        )
    ]


def clean_records(
    files: DataFrame,
    keep: Sequence[str] = (),
    columns: Sequence[str] = FIELDS,
    with_others: bool = False,
) -> DataFrame:
    """Parse valid files into one row per record, with ``columns``, ``keep`` and optionally ``OTHER_COLUMNS``.

    Fields are matched by cleaned name, so column order, case and header annotations do not matter. Values
    are trimmed and remain strings, date separators become dashes, and empty or missing fields are null.
    Year and month are partition columns, so their whitespace-only values also become null.
    """
    position_by_name = F.map_from_arrays(
        "names", F.sequence(F.lit(0), F.size("names") - 1)
    )
    extra_positions = F.map_filter(
        position_by_name, lambda _, position: ~F.array_contains("positions", position)
    )
    valid_files = (
        with_header_status(files)
        .filter(F.col("status") == "ok")
        .withColumn("positions", _column_positions(columns))
    )
    layouts = valid_files.withColumns(
        {"kept": F.struct(*keep), "others": extra_positions}
    )

    records = layouts.select(
        "kept", "positions", "others", F.explode(data_records("body")).alias("record")
    )
    extra_values = F.when(
        F.size("others") > 0,
        F.transform_values("others", lambda _, position: F.get("values", position)),
    )
    passthrough_cols = (
        ["kept.*", extra_values.alias(OTHER_COLUMNS)] if with_others else ["kept.*"]
    )
    return _normalize_records(
        records.withColumn("values", fields("record")), columns, *passthrough_cols
    )


def _column_positions(columns: Sequence[str]) -> Column:
    """Return each column's zero-based index in the file header, or -1 if it is absent."""
    return F.transform(
        string_array_literal(columns),
        lambda name: (F.array_position("names", F.lower(name)) - 1).cast("int"),
    )


def _normalize_records(
    records: DataFrame, columns: Sequence[str], *passthrough_cols: Column | str
) -> DataFrame:
    trimmed_values = F.transform(
        "values", lambda field: F.when(field != "", trimmed(field))
    )
    select_exprs = (
        F.expr(f"get(values, positions[{i}]) AS {quoted(name)}")
        for i, name in enumerate(columns)
    )
    projected_df = records.withColumn("values", trimmed_values).select(
        *select_exprs, *passthrough_cols
    )
    date_cols, partition_cols = (
        [name for name in columns if name.lower() in group]
        for group in (["date"], PARTITION_FIELDS)
    )
    return trim_to_null(
        normalize_date_separators(projected_df, date_cols), partition_cols
    )
