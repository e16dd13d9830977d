"""Aggregations, rollups and incremental merges of signed totals by calendar month, country and product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.finance.records import (
    LEDGER_PARTITION_FIELDS,
    MONEY_FIELDS,
    parse_complete_sales,
)
from tidymill.functions.dates import format_month, month_index_to_year
from tidymill.functions.numbers import money, safe_divide, total
from tidymill.operators.merging import merge_into
from tidymill.operators.ranking import preview
from tidymill.sources.snapshots import TransactionId, SnapshotTable

GROUP = ("sale_month", "country", "product")


def _money_totals() -> list[Column]:
    return [total(name).alias(name) for name in MONEY_FIELDS]


def _aggregate_sales(
    ledger: DataFrame, value_columns: tuple[str, ...], *aggregates: Column
) -> DataFrame:
    parsed = parse_complete_sales(
        ledger, "month", optional=("country", "product", *value_columns)
    )
    return (
        parsed.groupBy("month", "country", "product")
        .agg(*aggregates)
        .withColumn("sale_month", format_month("month"))
    )


def get_top_sales(ledger: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` sales totals by month, country and product, in descending order."""
    report = _aggregate_sales(ledger, ("sales",), total("sales").alias("sales")).select(
        *GROUP, "sales"
    )
    return preview(
        report, [F.desc_nulls_last("sales"), *map(F.asc_nulls_last, GROUP)], n
    )


def rollup(ledger: DataFrame) -> DataFrame:
    """Compute totals at every ``depth``, from the grand total (0) down to year, month, country and product (4).

    Records are pre-aggregated at the finest grain, so only those totals are expanded to five levels.
    """
    units = F.sum("units").alias("units")
    base_totals = _aggregate_sales(
        ledger,
        ("units", *MONEY_FIELDS),
        F.count("*").alias("n_rows"),
        units,
        *_money_totals()
    )
    levels = ("sale_year", *GROUP)
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    return (
        base_totals.withColumn("sale_year", month_index_to_year("month"))
        .rollup(*levels)
        .agg(depth, F.sum("n_rows").alias("n_rows"), units, *_money_totals())
        .select(
            "depth", *levels, "n_rows", F.col("units").cast("double"), *MONEY_FIELDS
        )
        .withColumn("profit_ratio", safe_divide("profit", "cogs"))
    )


def _open_totals_table(spark: SparkSession, location: str) -> SnapshotTable:
    return SnapshotTable(spark, location, ["sale_month"])


def merge_totals(batch: DataFrame, location: str, name: str) -> None:
    """Merge a batch of ledger rows into the stored totals. Retries with the same ``name`` are idempotent.

    Earlier records are not reprocessed, and month partitions without new rows are not rewritten.
    """
    table = _open_totals_table(batch.sparkSession, location)
    next_version = F.lit(table.version + 1)
    totals = _aggregate_sales(
        batch, MONEY_FIELDS, F.count("*").alias("n_rows"), *_money_totals()
    ).drop("month")

    def combine_totals(df: DataFrame) -> DataFrame:
        load_bounds = F.min("first_load").alias("first_load"), F.max("last_load").alias(
            "last_load"
        )
        return df.groupBy(*GROUP).agg(
            F.sum("n_rows").alias("n_rows"), *_money_totals(), *load_bounds
        )

    merge_into(
        table,
        totals.withColumns({"first_load": next_version, "last_load": next_version}),
        combine_totals,
        TransactionId(name),
    )


def read_totals(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored totals, with the ``outcome`` of the latest merge: ``inserted``, ``updated`` or ``kept``."""
    table = _open_totals_table(spark, location)
    is_new = F.col("first_load") == table.version
    is_changed = F.col("last_load") == table.version
    outcome = F.when(is_new, "inserted").when(is_changed, "updated").otherwise("kept")
    return table.read().select(
        *GROUP, "n_rows", *MONEY_FIELDS, outcome.alias("outcome")
    )


def compute_partition_totals(ledger: DataFrame) -> DataFrame:
    """Compute control totals per partition of a stored ledger: row count, distinct records and signed sales."""
    amounts = ledger.select(
        *LEDGER_PARTITION_FIELDS, "record_id", money("net_sales").alias("sales")
    )
    return amounts.groupBy(*LEDGER_PARTITION_FIELDS).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("record_id").alias("n_records"),
        total("sales").alias("sales"),
    )
