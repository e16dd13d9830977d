"""Monthly trends by country and product, computed from signed amounts.

Records are aggregated by month before any window function is applied, so a product's window
partition has one row per calendar month regardless of its record count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymill.finance.records import parse_complete_sales
from tidymill.functions.dates import (
    format_month,
    previous_period_value,
    month_index_to_year,
)
from tidymill.functions.numbers import TOTAL_TYPE, safe_divide, total
from tidymill.operators.ordering import running_totals
from tidymill.operators.ranking import rank_in_group
from tidymill.plans.scratch import materialize


def compute_monthly_totals(ledger: DataFrame, by: str, amount: str) -> DataFrame:
    """Sum the valid amounts, grouped by the ``by`` column and the ``month`` index."""
    return (
        parse_complete_sales(ledger, by, "month", amount)
        .groupBy(by, "month")
        .agg(total(amount).alias(amount))
    )


def compute_rank_changes(ledger: DataFrame) -> DataFrame:
    """Compute each country's monthly sales, sales share, rank and month-over-month rank change."""
    share = safe_divide("sales", F.sum("sales").over(Window.partitionBy("month")))
    shares_df = compute_monthly_totals(ledger, "country", "sales").withColumn(
        "sales_share", share
    )
    previous_rank = previous_period_value("sales_rank", ["country"], "month")
    return rank_in_group(shares_df, ["month"], "sales", name="sales_rank").select(
        format_month("month").alias("sale_month"),
        "country",
        "sales",
        "sales_share",
        "sales_rank",
        previous_rank.alias("previous_rank"),
        (previous_rank - F.col("sales_rank")).alias("places_gained"),
    )


def compute_sales_trend(ledger: DataFrame) -> DataFrame:
    """Compute gap-filled monthly sales per product, with YTD and trailing 3-month totals and YoY growth."""
    product_window = Window.partitionBy("product").orderBy("month")
    month, sales = F.col("month"), F.col("sales")
    gap_filled_df = (
        compute_monthly_totals(ledger, "product", "sales")
        .withColumn("until", F.coalesce(F.lead(month).over(product_window) - 1, month))
        .select(
            "product",
            "sales",
            F.posexplode(F.sequence(month, "until")).alias("months_on", "month"),
        )
        .withColumn("sales", F.when(F.col("months_on") == 0, sales).otherwise(0))
        .withColumn("year_earlier", F.lag(sales, 12).over(product_window))
    )
    ytd_window = Window.partitionBy("product", month_index_to_year(month)).orderBy(
        "month"
    )
    prior_year_sales = F.col("year_earlier")
    return gap_filled_df.select(
        "product",
        format_month(month).alias("sale_month"),
        "sales",
        F.sum(sales).over(ytd_window).cast(TOTAL_TYPE).alias("year_to_date"),
        F.sum(sales)
        .over(product_window.rowsBetween(-2, 0))
        .cast(TOTAL_TYPE)
        .alias("trailing_3"),
        F.when(
            prior_year_sales > 0,
            safe_divide(sales - prior_year_sales, prior_year_sales),
        ).alias("yearly_growth"),
    )


def find_loss_streaks(ledger: DataFrame, min_months: int = 2) -> DataFrame:
    """Find each product's maximal streaks of at least ``min_months`` consecutive loss-making months."""
    # Gaps and islands: the month index minus the row number is constant within a streak.
    streak_id = F.col("month") - F.row_number().over(
        Window.partitionBy("product").orderBy("month")
    )
    return (
        compute_monthly_totals(ledger, "product", "profit")
        .filter(F.col("profit") < 0)
        .withColumn("run", streak_id)
        .groupBy("product", "run")
        .agg(
            format_month(F.min("month")).alias("first_month"),
            format_month(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            total("profit").alias("profit"),
        )
        .filter(F.col("n_months") >= min_months)
        .drop("run")
    )


def assign_abc_classes(
    ledger: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by the cumulative share of higher-ranked products."""
    totals_df = (
        parse_complete_sales(ledger, "product", "sales")
        .groupBy("product")
        .agg(total("sales").alias("sales"))
    )
    products_df = materialize(totals_df.filter(F.col("sales") > 0))
    amounts = {"row_no": F.lit(1), "so_far": F.col("sales")}
    preceding_x100 = (F.col("so_far") - F.col("sales")) * 100
    grand_total = products_df.agg(total("sales")).scalar()
    abc_class = (
        F.when(preceding_x100 < grand_total * a_percent, "A")
        .when(preceding_x100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return running_totals(
        products_df, [], [F.desc("sales"), "product"], amounts
    ).select(
        "product",
        "sales",
        "row_no",
        safe_divide("so_far", grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_price_volume_effects(ledger: DataFrame) -> DataFrame:
    """Decompose each product's year-over-year sales change into volume and price effects."""
    sales, units, prev_sales, prev_units = map(
        F.col, ("sales", "units", "previous_sales", "previous_units")
    )
    yearly_df = (
        parse_complete_sales(ledger, "product", "month", "units", "sales")
        .filter((units > 0) & (sales > 0))
        .groupBy("product", month_index_to_year("month").alias("sale_year"))
        .agg(total(sales).alias("sales"), F.sum(units).alias("units"))
        .withColumns(
            {
                f"previous_{name}": previous_period_value(
                    name, ["product"], "sale_year"
                )
                for name in ("sales", "units")
            }
        )
        .filter(prev_sales.isNotNull())
    )
    volume_effect = safe_divide(units - prev_units, prev_units) * prev_sales
    # Cross-multiplying in cents is exact, so an unchanged price yields exactly 0 unless the multiplication overflows.
    cross_diff = F.try_multiply(sales * 100, prev_units) - F.try_multiply(
        prev_sales * 100, units
    )
    price_effect = F.coalesce(
        safe_divide(cross_diff, prev_units * 100), sales - prev_sales - volume_effect
    )
    return yearly_df.select(
        "product",
        "sale_year",
        sales,
        prev_sales,
        volume_effect.alias("volume_effect"),
        price_effect.alias("price_effect"),
    )
