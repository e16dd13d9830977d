"""Models fitted to the ledger: a sales forecast and price elasticities."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.finance.records import parse_complete_sales
from tidymill.functions.dates import month_index, format_month
from tidymill.functions.numbers import TOTAL_TYPE, safe_divide, total, total_or_zero
from tidymill.operators.matrices import collect_dense_arrays
from tidymill.plans.scratch import materialize

_MAX_LOG_GROWTH = 50


def fit_market_curve(
    record_counts: np.ndarray, sales: np.ndarray, horizon: int
) -> np.ndarray:
    """Estimate the relative market size for each historical month and ``horizon`` future months.

    Growth is the median year-over-year change, and seasonality is estimated from record counts, so
    both are robust to a single mistyped amount. Each calendar month's median includes the median of
    its three-month window as one extra observation, so only recurring peaks count as seasonal.
    """

    def estimate_monthly_growth(series: np.ndarray) -> float:
        previous, current = series[:-12], series[12:]
        valid = (previous > 0) & (current > 0)
        return (
            float(np.median(np.log(current[valid] / previous[valid]))) / 12
            if valid.any()
            else 0.0
        )

    active_steps = np.flatnonzero(record_counts)
    detrended = (
        np.log(record_counts[active_steps])
        - estimate_monthly_growth(record_counts) * active_steps
    )
    seasonality = np.zeros(12)
    for month in np.unique(active_steps % 12):
        window_median = np.median(detrended[(active_steps - month + 1) % 12 <= 2])
        seasonality[month] = np.median(
            [*detrended[active_steps % 12 == month], window_median]
        ) - np.median(detrended)
    steps = np.arange(len(record_counts) + horizon)
    # Clip the trend so that an outlier dated a century ago cannot compound growth beyond the range of a double.
    trend = np.clip(
        estimate_monthly_growth(sales) * (steps - active_steps.max(initial=0)),
        -_MAX_LOG_GROWTH,
        _MAX_LOG_GROWTH,
    )
    return np.exp(seasonality[steps % 12] + trend)


def forecast_sales(
    ledger: DataFrame, last_known: str, horizon: int = 6, half_life: float = 36
) -> DataFrame:
    """Return forecast and actual sales per country for the ``horizon`` months after ``last_known``.

    All countries share the market's seasonality and growth, because small countries have too few sales
    to estimate their own. A country's level is the weighted median of its sales relative to that curve,
    over all known months. Each month is weighted by the market's record count, with exponential decay
    of ``half_life`` months. ``baseline`` is the unweighted mean of the last twelve months.
    Months after ``last_known`` are used only for ``actual``.
    """
    monthly_totals = materialize(
        parse_complete_sales(ledger, "country", "month", "sales")
        .groupBy("country", "month")
        .agg(F.count("*").alias("n_rows"), total("sales").alias("sales"))
    )
    start_month = monthly_totals.agg(
        F.least(F.min("month"), F.lit(month_index(last_known)))
    ).first()[0]
    # The supported date range limits this to 2,400 months.
    n_known = month_index(last_known) + 1 - start_month
    monthly = monthly_totals.withColumn("step", F.col("month") - start_month)
    step = F.col("step")
    is_known = F.col("step") < n_known
    market_totals = (
        monthly.filter(is_known)
        .groupBy(step)
        .agg(F.sum("n_rows"), total("sales").cast("double"))
    )
    record_counts, sales = collect_dense_arrays(market_totals, [n_known])
    curve = F.lit(fit_market_curve(record_counts, sales, horizon))
    weights = record_counts * 0.5 ** (np.arange(n_known)[::-1] / half_life)

    def get_sales(month):
        return F.coalesce(F.try_element_at("series", month), F.lit(0).cast(TOTAL_TYPE))

    def make_entry(level, weight):
        return F.struct(level.alias("level"), weight.alias("weight"))

    def accumulate_to_median(acc, entry):
        updated = make_entry(entry["level"], acc["weight"] + entry["weight"])
        return F.when(acc["weight"] <= float(weights.sum()) / 2, updated).otherwise(acc)

    levels = F.transform(
        F.lit(weights),
        lambda weight, month: make_entry(get_sales(month) / curve[month], weight),
    )
    weighted_median = F.aggregate(
        F.array_sort(levels), make_entry(F.lit(0.0), F.lit(0.0)), accumulate_to_median
    )["level"]
    return (
        monthly.groupBy("country")
        .agg(
            F.bool_or(is_known).alias("has_history"),
            # One entry per calendar month.
            F.map_from_entries(F.collect_list(F.struct(step, "sales"))).alias("series"),
            total_or_zero(
                F.when(is_known & (step >= n_known - 12), F.col("sales"))
            ).alias("last_year"),
        )
        .filter("has_history")
        .withColumn("level", weighted_median)
        .withColumn(
            "step", F.explode(F.sequence(F.lit(n_known), F.lit(n_known + horizon - 1)))
        )
        .select(
            "country",
            format_month(step + start_month).alias("sale_month"),
            get_sales(step).alias("actual"),
            safe_divide("last_year", F.lit(12)).alias("baseline"),
            (F.col("level") * curve[step]).alias("forecast"),
        )
    )


def estimate_price_elasticity(
    ledger: DataFrame, min_rows: int = 30, min_variance: float = 1e-6
) -> DataFrame:
    """Regress log units on log price per product; coefficients are null if the price variance is too low."""
    observations = (
        parse_complete_sales(ledger, "product", "units", "sales")
        .filter((F.col("units") > 0) & (F.col("sales") > 0))
        .select(
            "product",
            F.ln(safe_divide("sales", "units")).alias("x"),
            F.ln("units").alias("y"),
        )
    )
    has_variance = F.var_pop("x") >= min_variance
    fits = observations.groupBy("product").agg(
        F.count("*").alias("n_rows"),
        F.when(has_variance, F.regr_slope("y", "x")).alias("elasticity"),
        F.when(has_variance, F.regr_intercept("y", "x")).alias("intercept"),
    )
    return fits.filter(F.col("n_rows") >= min_rows)
