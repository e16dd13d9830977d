"""The four monthly rankings of countries and products.

Month keys are not normalized, so ``2022-3`` and ``2022-03`` are ranked separately. Measures are summed
and ranked exactly, then formatted. By default amounts are parsed as unsigned: ``(N)`` becomes
positive N and ``-N`` becomes zero. ``signed=True`` treats losses and returns as negative.

Two options reproduce the output of legacy systems. ``float32`` uses single precision both when parsing
amounts (:func:`prepare_sales`) and when formatting them. ``nulls_first`` ranks null measures first.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.finance.files import (
    REQUIRED_FIELDS,
    sales_files_from_folder,
    report_rejected_files,
)
from tidymill.finance.ingest import open_sales_table
from tidymill.finance.records import MONEY_FIELDS
from tidymill.functions.dates import raw_month_key
from tidymill.functions.numbers import exact_ratio, format_ratio, two_decimals
from tidymill.operators.cleaning import (
    format_two_decimals,
    trim_to_null,
    parse_money_columns,
    parse_numeric_columns,
)
from tidymill.operators.ranking import bottom_k_per_group, top_k_per_group


def prepare_sales(
    records: DataFrame,
    signed: bool = False,
    keep: tuple[str, ...] = (),
    float32: bool = False,
) -> DataFrame:
    """Parse raw records into the typed columns and month key ``ym`` used by all rankings."""
    ym = raw_month_key("year", "month_number").alias("ym")
    selected = records.select(
        *keep, "country", "product", "units_sold", *MONEY_FIELDS, ym
    )
    parsed = parse_numeric_columns(
        trim_to_null(selected, ["country", "product"]), ["units_sold"]
    )
    return parse_money_columns(parsed, MONEY_FIELDS, signed, float32)


def sum_by_month(prepared: DataFrame, group_column: str, **measures: str) -> DataFrame:
    """Sum ``measures`` by ``group_column`` and month. Pass each measure as ``output_name="source_column"``."""
    return prepared.groupBy(group_column, "ym").agg(
        *(F.sum(column).alias(name) for name, column in measures.items())
    )


def top_countries_by_sales(
    prepared: DataFrame, k: int = 3, nulls_first: bool = False, float32: bool = False
) -> DataFrame:
    """Return the countries ranked 1 to ``k`` by highest sales in each month."""
    ranked = top_k_per_group(
        sum_by_month(prepared, "country", sales_c="sales"),
        ["ym"],
        "sales_c",
        k,
        nulls_first,
    )
    return format_two_decimals(ranked, ["sales_c"], float32)


def top_countries_by_profit_ratio(
    prepared: DataFrame, k: int = 3, nulls_first: bool = False, float32: bool = False
) -> DataFrame:
    """Return the countries ranked 1 to ``k`` by the ratio of total profit to total cost in each month."""
    sums = sum_by_month(prepared, "country", profit="profit", cogs="cogs")
    ratio = exact_ratio("profit", "cogs")
    sort_key = F.when(ratio[0].isNotNull(), ratio) if nulls_first else ratio
    ranked = top_k_per_group(sums, ["ym"], sort_key, k, nulls_first)
    return ranked.select(
        "country", "ym", format_ratio(ratio, float32).alias("profit_ratio"), "top"
    )


def top_products_by_units(
    prepared: DataFrame, k: int = 2, nulls_first: bool = False
) -> DataFrame:
    """Return the products ranked 1 to ``k`` by most units sold in each month."""
    sums = sum_by_month(prepared, "product", units_sold_p="units_sold")
    ranked = top_k_per_group(sums, ["ym"], "units_sold_p", k, nulls_first)
    return ranked.withColumn("units_sold_p", F.col("units_sold_p").cast("double"))


def bottom_products_by_profit(
    prepared: DataFrame, k: int = 2, nulls_first: bool = False, float32: bool = False
) -> DataFrame:
    """Return the products ranked 1 to ``k`` by lowest profit in each month."""
    sums = sum_by_month(prepared, "product", profit_p="profit")
    return format_two_decimals(
        bottom_k_per_group(sums, ["ym"], "profit_p", k, nulls_first),
        ["profit_p"],
        float32,
    )


def build_monthly_reports(
    prepared: DataFrame,
    k_countries: int = 3,
    k_products: int = 2,
    nulls_first: bool = False,
    float32: bool = False,
) -> DataFrame:
    """Build all four rankings, with columns ``report``, ``ym``, ``name``, ``value`` and ``top``.

    Uses one scan, one aggregation over both grouping sets, and one window to rank all reports.
    """
    sums = prepared.groupingSets(
        [["ym", "country"], ["ym", "product"]], "ym", "country", "product"
    ).agg(
        (F.grouping("product") == 1).alias("is_country"),
        *(F.sum(name).alias(name) for name in ("units_sold", *MONEY_FIELDS)),
    )

    is_country = F.col("is_country")
    profit = F.col("profit")
    country_entries = F.array(
        _report_entry("sales", F.array("sales")),
        _report_entry("profit_ratio", F.col("quotient")),
    )
    product_entries = F.array(
        _report_entry("units", F.array("units_sold")),
        _report_entry("low_profit", F.array(-profit)),
    )
    entries = sums.withColumn(
        "quotient", exact_ratio(F.when(is_country, profit), "cogs")
    ).select(
        "ym",
        F.coalesce("country", "product").alias("name"),
        F.when(is_country, k_countries).otherwise(k_products).alias("k"),
        F.inline(F.when(is_country, country_entries).otherwise(product_entries)),
    )
    # Sort by a double first, which is much cheaper to compare; the exact ``merit`` array only breaks ties.
    primary_score = F.col("merit")[0]
    sort_key = F.struct(primary_score.cast("double"), "merit")
    value = two_decimals(
        F.when(F.col("report") == "low_profit", -primary_score).otherwise(primary_score)
    )
    if float32:
        measure = F.when(
            F.col("report") == "low_profit", F.array(-primary_score)
        ).otherwise(F.col("merit"))
        value = F.when(F.col("report") == "units", value).otherwise(
            format_ratio(measure, float32)
        )
    if nulls_first:
        sort_key = F.when(primary_score.isNotNull(), sort_key)
    ranked = top_k_per_group(
        entries, ["ym", "report"], sort_key, max(k_countries, k_products), nulls_first
    )
    return ranked.filter(F.col("top") <= F.col("k")).select(
        "report", "ym", "name", value.alias("value"), "top"
    )


def _report_entry(report: str, score: Column) -> Column:
    """Build a group's struct for one report. ``score`` ranks descending, and is an array to support exact ratios."""
    return F.struct(F.lit(report).alias("report"), score.alias("merit"))


def reports_from_records(
    records: DataFrame,
    signed: bool = False,
    nulls_first: bool = False,
    float32: bool = False,
) -> DataFrame:
    """Build all four rankings from raw records."""
    return build_monthly_reports(
        prepare_sales(records, signed, float32=float32),
        nulls_first=nulls_first,
        float32=float32,
    )


def reports_from_folder(
    spark: SparkSession,
    folder: str,
    signed: bool = False,
    report_folder: str | None = None,
    nulls_first: bool = False,
    float32: bool = False,
    **csv_options,
) -> DataFrame:
    """Build all four rankings from the CSV files under ``folder``. Invalid files are reported and skipped."""
    files = sales_files_from_folder(spark, folder, **csv_options)
    report_rejected_files(files.headers, report_folder)
    return reports_from_records(
        files.records(REQUIRED_FIELDS), signed, nulls_first, float32
    )


def reports_from_table(
    spark: SparkSession,
    table: str = "financial",
    signed: bool = False,
    nulls_first: bool = False,
    float32: bool = False,
) -> DataFrame:
    """Build all four rankings from an existing sales table, identified by name or location."""
    return reports_from_records(
        open_sales_table(spark, table), signed, nulls_first, float32
    )


def reconcile_reports(records: DataFrame) -> DataFrame:
    """Compare exact and legacy (single-precision, nulls-first) rankings, and classify each row's ``difference``."""
    # A struct join key also matches rows whose name is null.
    join_key = F.struct("report", "ym", "name").alias("key")
    exact = reports_from_records(records).select(join_key, "value", "top")
    legacy = reports_from_records(records, nulls_first=True, float32=True).select(
        join_key, "value", "top"
    )
    difference = (
        F.when(F.col("legacy_top").isNull(), "exact_only")
        .when(F.col("top").isNull(), "legacy_only")
        .when(F.col("top") != F.col("legacy_top"), "rank")
        .when(~F.col("value").eqNullSafe(F.col("legacy_value")), "value")
        .otherwise("none")
    )
    joined = exact.join(legacy.toDF("key", "legacy_value", "legacy_top"), "key", "full")
    return joined.select(
        "key.*",
        "value",
        "top",
        "legacy_value",
        "legacy_top",
        difference.alias("difference"),
    )
