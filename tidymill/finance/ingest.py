"""Loading sales into tables partitioned by year and month, and reading periods back."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.finance.files import (
    SalesFiles,
    get_column_lineage,
    sales_files_from_folder,
    sales_files_from_rows,
    report_rejected_files,
    get_table_columns,
)
from tidymill.finance.records import (
    FIELDS,
    LEDGER_PARTITION_FIELDS,
    PARTITION_FIELDS,
    with_standard_field_names,
)
from tidymill.finance.totals import compute_partition_totals
from tidymill.functions.columns import string_array_literal
from tidymill.operators.cleaning import normalize_date_separators, trim_to_null
from tidymill.operators.compaction import compact
from tidymill.operators.merging import insert_missing
from tidymill.operators.reshape import stack_columns
from tidymill.sources.catalog import (
    append_to_table,
    attach_table,
    read_partitioned,
    read_table,
)
from tidymill.sources.partitions import encode_partition_value, decode_partition_columns
from tidymill.sources.snapshots import TransactionId, SnapshotTable


def ingest_files(
    files: DataFrame,
    table: str,
    location: str | None = None,
    report_folder: str | None = None,
) -> DataFrame:
    """Append the cleaned records of sales files to a catalog table, and return the rejected files.

    Every column of a valid file becomes a table column, with the casing of its first occurrence.
    Not idempotent: loading a file twice duplicates its rows. The table is stored at ``location``,
    or in the warehouse directory by default.
    """
    return _ingest_sales_files(
        sales_files_from_rows(files), table, location, report_folder
    )


def ingest_folder(
    spark: SparkSession,
    folder: str,
    table: str = "financial",
    location: str | None = None,
    report_folder: str | None = None,
    **csv_options,
) -> DataFrame:
    """Ingest all CSV files under ``folder``. See :func:`ingest_files`."""
    return _ingest_sales_files(
        sales_files_from_folder(spark, folder, **csv_options),
        table,
        location,
        report_folder,
    )


def _ingest_sales_files(
    batch: SalesFiles, table: str, location: str | None, report_folder: str | None
) -> DataFrame:
    rejected_files = report_rejected_files(batch.headers, report_folder)
    append_to_table(
        batch.records(get_table_columns(batch.headers) or FIELDS),
        table,
        PARTITION_FIELDS,
        location,
    )
    return rejected_files


def ingest_with_history(
    batch_dfs: Sequence[DataFrame],
    table: str,
    location: str | None = None,
    report_folder: str | None = None,
) -> DataFrame:
    """Load batches of sales files into a new table, and return each column's lineage and completeness counts."""
    spark = batch_dfs[0].sparkSession
    batches = [sales_files_from_rows(batch_df) for batch_df in batch_dfs]
    for batch in batches:
        report_rejected_files(batch.headers, report_folder)
        # Skip batches with no valid files so they do not determine the casing of the table's column names.
        if columns := get_table_columns(batch.headers):
            append_to_table(batch.records(columns), table, PARTITION_FIELDS, location)

    table_df = (
        read_table(spark, table)
        if spark.catalog.tableExists(table)
        else batches[0].records(FIELDS)
    )
    is_populated = (F.col("value") != "").eqNullSafe(True)
    by_column = stack_columns(table_df, [], table_df.columns).groupBy("position")
    completeness = by_column.agg(
        F.count_if(is_populated).alias("n_filled"),
        F.count_if(~is_populated).alias("n_missing"),
    )
    column_names = spark.range(1).select(
        F.posexplode(string_array_literal(table_df.columns)).alias(
            "position", "column_name"
        )
    )
    lineage = get_column_lineage(
        reduce(DataFrame.union, (batch.headers for batch in batches))
    )
    return (
        column_names.join(lineage, F.lower("column_name") == F.col("name"))
        .join(completeness, "position", "left")
        .select(
            "column_name",
            F.col("first.file_id").alias("first_file_id"),
            "n_files",
            "n_filled",
            "n_missing",
        )
        .fillna(0, ["n_filled", "n_missing"])
    )


def store_ledger(ledger: DataFrame, table: str, location: str | None = None) -> None:
    """Append ledger rows to a catalog table, trimming strings and converting blanks to null."""
    append_to_table(trim_to_null(ledger), table, LEDGER_PARTITION_FIELDS, location)


def open_sales_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a sales table with standard field names. ``table`` is a table name, or a path if it contains a slash."""
    if "/" in table:
        return with_standard_field_names(read_partitioned(spark, table))
    attach_table(spark, table)
    return with_standard_field_names(read_table(spark, table))


def read_period(
    spark: SparkSession, table: str, year: str, months: Sequence[str]
) -> DataFrame:
    """Read the given months from a ledger table, pruning all other partitions.

    ``year`` and ``months`` must match the ledger's string values exactly.
    """
    attach_table(spark, table)
    partition_exprs = (
        encode_partition_value(F.lit(value)) for value in (year, *months)
    )
    encoded_year, *encoded_months = spark.range(1).select(*partition_exprs).first()
    period_df = spark.sql(
        "SELECT * FROM IDENTIFIER(:table) WHERE sale_year = :year AND array_contains(:months, month_number)",
        args={"table": table, "year": encoded_year, "months": encoded_months},
    )
    columns = [
        "record_id",
        "country",
        "product",
        "units_sold",
        "sales",
        "cogs",
        "profit",
        "year",
    ]
    return with_standard_field_names(decode_partition_columns(period_df)).select(
        *columns, F.col("month_number").alias("month")
    )


def open_ledger_snapshot_table(spark: SparkSession, location: str) -> SnapshotTable:
    """Open the ledger as a snapshot table, whose atomic commits make loads and compactions restartable."""
    return SnapshotTable(spark, location, LEDGER_PARTITION_FIELDS)


def append_ledger_batch(ledger: DataFrame, location: str, batch_name: str) -> None:
    """Append a batch without deduplicating it, trimming strings and converting blanks to null.

    Retrying with the same ``batch_name`` is a no-op.
    """
    open_ledger_snapshot_table(ledger.sparkSession, location).append(
        trim_to_null(ledger), TransactionId(batch_name)
    )


def insert_new_records(ledger: DataFrame, location: str) -> None:
    """Clean and insert records with a new ``record_id``, so overlapping batches and reruns create no duplicates."""
    cleaned_df = normalize_date_separators(trim_to_null(ledger), ["sale_date"])
    insert_missing(
        open_ledger_snapshot_table(ledger.sparkSession, location),
        cleaned_df,
        ["record_id"],
    )


def compact_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Compact the ledger table's small files, and return each partition's control totals and file counts."""
    table = open_ledger_snapshot_table(spark, location)
    # Use a struct as the join key so that null partition values also match.
    partition_key = F.struct(*table.partition_by).alias("partition")
    file_counts = compact(table).select(partition_key, "files_before", "files_after")
    return (
        compute_partition_totals(table.read())
        .select("*", partition_key)
        .join(file_counts, "partition")
        .drop("partition")
    )
