"""Data quality checks to run on the ledger before reporting."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.finance.records import MONEY_FIELDS, parse_complete_sales, parse_sales
from tidymill.functions.columns import string_array_literal
from tidymill.functions.dates import month_end, format_month, date_to_month_index
from tidymill.functions.numbers import total_or_zero
from tidymill.functions.text import trimmed
from tidymill.operators.cleaning import text_columns
from tidymill.operators.joins import lookup_join
from tidymill.operators.quantiles import exact_quantiles
from tidymill.operators.reshape import stack_columns
from tidymill.plans.shaping import constant_frame

_TYPED_COLUMNS = (
    "record_id",
    "exported_at",
    "segment",
    "country",
    "product",
    "units",
    *MONEY_FIELDS,
    "sale_day",
    "remark",
)


def _validation_errors() -> Column:
    """Return a parsed row's failed checks as a comma-separated string, empty if the row is valid."""
    sales, cogs, profit = map(F.col, ("sales", "cogs", "profit"))
    error_conditions = {
        "country": F.isnull("country"),
        "product": F.isnull("product"),
        "units": F.isnull("units"),
        "money": sales.isNull() | cogs.isNull() | profit.isNull(),
        "date": F.isnull("sale_day"),
        "month": F.isnull("month"),
        "period": date_to_month_index("sale_day") != F.col("month"),
        "balance": F.abs(sales - cogs - profit) * 100 > 1,
    }
    return F.concat_ws(
        ",",
        *(F.when(condition, reason) for reason, condition in error_conditions.items())
    )


def validate_ledger(ledger: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into two new Parquet tables under ``folder`` in one pass, and return both.

    ``verdict=sound`` holds the parsed valid rows. ``verdict=quarantined`` holds the raw invalid rows,
    with every failed check listed in ``reasons``.
    """
    is_invalid = F.col("reasons") != ""
    validated = parse_sales(ledger, *_TYPED_COLUMNS, "month", "raw").withColumn(
        "reasons", _validation_errors()
    )
    df = validated.select(
        *_TYPED_COLUMNS, F.when(is_invalid, F.col("raw")).alias("raw"), "reasons"
    )
    df = df.withColumn("verdict", F.when(is_invalid, "quarantined").otherwise("sound"))
    df.write.partitionBy("verdict").parquet(folder)

    stored = ledger.sparkSession.read.schema(df.schema).parquet(folder)
    is_valid = F.col("verdict") == "sound"
    return stored.filter(is_valid).select(*_TYPED_COLUMNS), stored.filter(
        ~is_valid
    ).select("raw.*", "reasons")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts and the maximum length for each string column.

    All columns are profiled in one scan. Grouping by value first avoids a distinct aggregation.
    """
    column_names = text_columns(df)
    raw_value = F.col("value")
    trimmed_value = F.col("trimmed")
    row_count = F.col("n")
    value_stats = (
        stack_columns(df, [], column_names)
        .withColumn("trimmed", trimmed(raw_value))
        .groupBy("position", "trimmed")
        .agg(
            F.count("*").alias("n"),
            F.count_if(raw_value != trimmed_value).alias("n_padded"),
            F.max(F.length(raw_value)).alias("length"),
        )
    )
    # Add a zero-count row per column so that an empty table still gets a profile.
    zero_counts = constant_frame(
        df.sparkSession,
        [(i, 0, 0) for i in range(len(column_names))],
        "position int, n long, n_padded long",
    )
    return (
        value_stats.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(
            string_array_literal(column_names)[F.col("position")].alias("column_name")
        )
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(F.when(trimmed_value.isNull(), row_count).otherwise(0)).alias(
                "n_null"
            ),
            F.sum(F.when(trimmed_value == "", row_count).otherwise(0)).alias("n_blank"),
            F.sum("n_padded").alias("n_padded"),
            F.count_if(trimmed_value != "").alias("n_distinct"),
            F.max("length").alias("max_length"),
        )
    )


def find_duplicate_bookings(ledger: DataFrame) -> DataFrame:
    """Find sales with the same country, product, day, units and amount under two or more record IDs."""
    key_columns = ("country", "product", "sale_day", "units", "sales")
    return (
        parse_complete_sales(ledger, "record_id", *key_columns)
        .groupBy(*key_columns)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.count_distinct("record_id").alias("n_records"),
        )
        .filter(F.col("n_records") > 1)
        .select("first_record_id", *key_columns, "n_records")
        .withColumn("units", F.col("units").cast("double"))
    )


def summarize_late_bookings(ledger: DataFrame) -> DataFrame:
    """Summarize the rows and sales exported after month end, per month and country."""
    parsed = parse_complete_sales(
        ledger, "month", optional=("country", "sales", "exported_at")
    )
    is_late = F.col("delay") > 0
    return (
        parsed.withColumn(
            "delay", F.datediff(F.col("exported_at").cast("date"), month_end("month"))
        )
        .groupBy(F.col("month").alias("sale_month"), "country")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_late).alias("n_late"),
            total_or_zero("sales").alias("sales"),
            total_or_zero(F.when(is_late, F.col("sales"))).alias("late_sales"),
            F.max(F.when(is_late, F.col("delay"))).alias("max_delay"),
        )
        .withColumn("sale_month", format_month("sale_month"))
    )


def find_sales_outliers(
    ledger: DataFrame, min_rows: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find sales more than ``iqr_multiplier`` interquartile ranges above their product's exact third quartile."""
    sales = parse_complete_sales(ledger, "record_id", "product", "sales").filter(
        F.col("sales") > 0
    )
    quartiles = exact_quantiles(
        sales, ["product"], "sales", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    q1, q3 = F.col("q1"), F.col("q3")
    return (
        lookup_join(
            sales,
            quartiles.filter(F.col("n_rows") >= min_rows).drop("n_rows"),
            ["product"],
        )
        .filter(F.col("sales") > q3 + (q3 - q1) * iqr_multiplier)
        .select("record_id", "product", "sales", "q1", "q3")
    )
