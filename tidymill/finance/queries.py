"""Query entry points for the sales jobs, reading ``ledger_rows`` and ``ledger_files`` from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.finance import (
    files,
    ingest,
    models,
    quality,
    reports,
    sketches,
    totals,
    trends,
)
from tidymill.finance.records import (
    FIELDS,
    MONEY_FIELDS,
    parse_sales,
    with_standard_field_names,
)
from tidymill.functions.dates import raw_month_key
from tidymill.functions.numbers import safe_divide
from tidymill.operators import cleaning, ranking
from tidymill.operators.ordering import full_ranking
from tidymill.operators.reshape import union_tagged
from tidymill.plans.scratch import create_scratch_folder
from tidymill.plans.shaping import prevent_filter_pushdown, ensure_min_parallelism
from tidymill.sources.catalog import read_table, scratch_table
from tidymill.sources.datasets import load, split_at
from tidymill.sources.files import read_csv, write_csv


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ledger_rows")


def _load_prepared_ledger(
    spark: SparkSession, data_dir: str, signed: bool = False
) -> DataFrame:
    return reports.prepare_sales(
        with_standard_field_names(_load_ledger(spark, data_dir)),
        signed,
        keep=("record_id",),
    )


def _create_ledger_table(spark: SparkSession, data_dir: str) -> str:
    table, location = scratch_table(spark, "financial")
    ingest.store_ledger(_load_ledger(spark, data_dir), table, location)
    return table


# Monthly rankings


def financial_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record into the typed columns and month key used by the rankings."""
    return _load_prepared_ledger(spark, data_dir).withColumn(
        "units_sold", F.col("units_sold").cast("double")
    )


def monthly_top_countries_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three countries with the highest sales in each month."""
    return reports.top_countries_by_sales(_load_prepared_ledger(spark, data_dir))


def monthly_top_countries_by_profit_ratio(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the three countries with the highest profit-to-cost ratio in each month."""
    return reports.top_countries_by_profit_ratio(_load_prepared_ledger(spark, data_dir))


def monthly_top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two products with the most units sold in each month."""
    return reports.top_products_by_units(_load_prepared_ledger(spark, data_dir))


def monthly_bottom_products_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two products with the lowest profit in each month."""
    return reports.bottom_products_by_profit(_load_prepared_ledger(spark, data_dir))


def financial_reports_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four rankings, treating losses and returns as negative."""
    return reports.build_monthly_reports(
        _load_prepared_ledger(spark, data_dir, signed=True)
    )


def financial_reports_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger to a partitioned table, then build all four rankings from that table."""
    return reports.reports_from_table(spark, _create_ledger_table(spark, data_dir))


def financial_ingest_then_report(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-01-01"
) -> DataFrame:
    """Ingest the files received before the cutoff, append the rest, and build the rankings from the table."""
    table, location = scratch_table(spark, "financial")
    report_folder = create_scratch_folder(spark, "unusable")
    for batch in split_at(load(spark, data_dir, "ledger_files"), "received_at", cutoff):
        ingest.ingest_files(batch, table, location, report_folder)
    return reports.reports_from_table(spark, table)


def financial_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact rankings with the legacy ones (single-precision amounts, nulls first)."""
    return reports.reconcile_reports(
        with_standard_field_names(_load_ledger(spark, data_dir))
    )


def monthly_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum signed sales by country and raw month key."""
    return reports.sum_by_month(
        _load_prepared_ledger(spark, data_dir, signed=True), "country", sales="sales"
    )


def monthly_country_profit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of total signed profit to total cost by country and raw month key."""
    sums = reports.sum_by_month(
        _load_prepared_ledger(spark, data_dir, signed=True),
        "country",
        profit="profit",
        cogs="cogs",
    )
    return sums.withColumn("profit_ratio", safe_divide("profit", "cogs"))


def _monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sum_by_month(
        _load_prepared_ledger(spark, data_dir, signed=True), "product", sales="sales"
    )


def monthly_product_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by signed sales within each month."""
    return full_ranking(_monthly_product_sales(spark, data_dir), ["ym"], "sales")


def monthly_best_selling_products(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by signed sales in each month."""
    return ranking.top_k_per_group(
        _monthly_product_sales(spark, data_dir), ["ym"], "sales", k
    )


def monthly_weakest_countries(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the bottom ``k`` countries by signed sales in each month."""
    return ranking.bottom_k_per_group(
        monthly_country_sales(spark, data_dir), ["ym"], "sales", k
    )


def country_ranking_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the monthly ranking of countries by sales."""
    return ranking.preview(
        monthly_top_countries_by_sales(spark, data_dir),
        ["ym", "top", F.asc_nulls_last("country")],
    )


# Cleaning steps and extracts


def trimmed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with leading and trailing whitespace trimmed."""
    return cleaning.trim_columns(_load_ledger(spark, data_dir))


def dashed_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each record's date string and normalize its separators to dashes."""
    return cleaning.normalize_date_separators(
        _load_ledger(spark, data_dir).select("record_id", "sale_date"), ["sale_date"]
    )


def record_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month key under which each record is ranked."""
    return _load_ledger(spark, data_dir).select(
        "record_id", raw_month_key("sale_year", "month_number").alias("ym")
    )


def record_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's units as an exact number, or null if unparseable."""
    return cleaning.parse_numeric_columns(
        _load_ledger(spark, data_dir).select("record_id", "units_sold"), ["units_sold"]
    )


def clean_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's sales, cost and profit as exact signed amounts."""
    amounts = with_standard_field_names(_load_ledger(spark, data_dir)).select(
        "record_id", *MONEY_FIELDS
    )
    return cleaning.parse_money_columns(amounts, MONEY_FIELDS)


def plain_money_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's amounts as plain strings with two decimals, for systems that require that format."""
    return cleaning.format_two_decimals(
        clean_money_columns(spark, data_dir), MONEY_FIELDS
    )


def ledger_in_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the ledger columns to match the sales file schema."""
    return _load_ledger(spark, data_dir).toDF("record_id", "exported_at", *FIELDS)


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight raw columns required by the rankings."""
    records = ledger_in_file_layout(spark, data_dir)
    month = F.col("month_number").alias("month")
    return records.select(
        "country", "product", "units_sold", *MONEY_FIELDS, "year", month
    )


def record_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's amounts with its unit price and profit margin."""
    amounts = parse_sales(
        _load_ledger(spark, data_dir), "record_id", "units", "sales", "profit"
    )
    return amounts.withColumns(
        {
            "unit_price": safe_divide("sales", "units"),
            "margin": safe_divide("profit", "sales"),
        }
    )


def matching_sales(
    spark: SparkSession, data_dir: str, condition: str = "sales > 0 AND profit < 0"
) -> DataFrame:
    """Filter parsed records by a SQL condition; the default selects sales made at a loss."""
    parsed = parse_sales(
        _load_ledger(spark, data_dir),
        "record_id",
        "country",
        "product",
        "sales",
        "profit",
    )
    return prevent_filter_pushdown(parsed).filter(condition)


def sales_of_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trimmed records from the ledger and the valid sales files, tagged with their source ``feed``."""
    feeds = {
        "ledger": cleaning.normalize_date_separators(
            ledger_in_file_layout(spark, data_dir), ["date"]
        ),
        "files": files.clean_records(
            ensure_min_parallelism(load(spark, data_dir, "ledger_files"))
        ),
    }
    combined = union_tagged(
        {name: df.select(*FIELDS) for name, df in feeds.items()}, "feed"
    )
    return cleaning.trim_to_null(combined, FIELDS)


# Storage


def stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger as a table partitioned by year and month, and return the table."""
    return read_table(spark, _create_ledger_table(spark, data_dir))


def stored_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger to a table, then select the eight report columns with Spark SQL."""
    query = """
        SELECT country, product, units_sold, net_sales AS sales, cogs, profit, sale_year AS year, month_number AS month
        FROM {table}"""
    return spark.sql(query, table=stored_ledger(spark, data_dir))


def financial_period_read(
    spark: SparkSession,
    data_dir: str,
    year: str = "2023",
    months: Sequence[str] = ("10", "11", "12"),
) -> DataFrame:
    """Write the ledger to a table, then read one period using partition pruning."""
    return ingest.read_period(
        spark, _create_ledger_table(spark, data_dir), year, months
    )


def financial_schema_history(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-01-01"
) -> DataFrame:
    """Ingest the sales files in two batches, and report each column's origin and completeness."""
    batches = split_at(load(spark, data_dir, "ledger_files"), "received_at", cutoff)
    return ingest.ingest_with_history(
        batches,
        *scratch_table(spark, "financial"),
        create_scratch_folder(spark, "unusable"),
    )


def financial_totals_merge(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01"
) -> DataFrame:
    """Write monthly totals as of the cutoff, merge in later exports, and return the totals with merge outcomes."""
    location = create_scratch_folder(spark, "totals")
    initial_batch, incremental_batch = split_at(
        _load_ledger(spark, data_dir), "exported_at", cutoff
    )
    totals.merge_totals(initial_batch, location, f"before {cutoff}")
    totals.merge_totals(incremental_batch, location, f"from {cutoff}")
    return totals.read_totals(spark, location)


def financial_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger in one batch per export quarter, compact it, and return each partition's totals and files."""
    ledger = _load_ledger(spark, data_dir)
    location = create_scratch_folder(spark, "ledger")
    for quarter in (1, 2, 3, 4):
        ingest.append_ledger_batch(
            ledger.filter(F.quarter("exported_at") == quarter),
            location,
            f"quarter {quarter}",
        )
    return ingest.compact_ledger(spark, location)


def ledger_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger to a CSV folder and read it back."""
    folder = f"{create_scratch_folder(spark, 'export')}/ledger"
    write_csv(_load_ledger(spark, data_dir), folder)
    return read_csv(spark, folder)


# Data quality


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized header fields of each sales file, flagging empty and colliding names."""
    return files.extract_header_fields(load(spark, data_dir, "ledger_files"))


def ledger_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each sales file for header errors, ragged records and duplicate delivery."""
    return files.audit_files(
        ensure_min_parallelism(load(spark, data_dir, "ledger_files"))
    )


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed valid records, quarantine invalid ones, and return each quarantined record's reasons."""
    _, quarantined = quality.validate_ledger(
        _load_ledger(spark, data_dir),
        f"{create_scratch_folder(spark, 'validation')}/ledger",
    )
    return quarantined.select("record_id", "reasons")


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each raw string column."""
    return quality.profile_columns(_load_ledger(spark, data_dir))


def ledger_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate sales booked under different record IDs."""
    return quality.find_duplicate_bookings(_load_ledger(spark, data_dir))


def ledger_late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales exported after month end, per month and country."""
    return quality.summarize_late_bookings(_load_ledger(spark, data_dir))


def product_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose sales amount is a high outlier for their product."""
    return quality.find_sales_outliers(_load_ledger(spark, data_dir))


# Totals, trends and estimates


def sales_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest sales totals by month, country and product."""
    return totals.get_top_sales(_load_ledger(spark, data_dir))


def financial_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by year, month, country and product, including the grand total."""
    return totals.rollup(_load_ledger(spark, data_dir))


def country_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by monthly sales, with their sales share and month-over-month rank change."""
    return trends.compute_rank_changes(_load_ledger(spark, data_dir))


def product_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly sales series for each product."""
    return trends.compute_sales_trend(_load_ledger(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of sales."""
    return trends.assign_abc_classes(_load_ledger(spark, data_dir))


def product_loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with losses in several consecutive months."""
    return trends.find_loss_streaks(_load_ledger(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's year-over-year sales change into volume and price effects."""
    return trends.compute_price_volume_effects(_load_ledger(spark, data_dir))


def country_sales_forecast(
    spark: SparkSession, data_dir: str, last_known: str = "2023-06"
) -> DataFrame:
    """Return forecast and actual sales per country for the six months after ``last_known``."""
    return models.forecast_sales(_load_ledger(spark, data_dir), last_known)


def product_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return models.estimate_price_elasticity(_load_ledger(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly HyperLogLog sketches, then estimate distinct products per country and month or year."""
    folder = create_scratch_folder(spark, "summaries")
    sketches.store_product_sketches(_load_ledger(spark, data_dir), folder)
    return sketches.estimate_distinct_products(spark, folder)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of sale amounts per month and segment."""
    return sketches.estimate_sales_quantiles(_load_ledger(spark, data_dir))
