"""Exact per-group quantiles of monetary amounts, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.plans.scratch import materialize


def _position(q: Fraction) -> Column:
    """Compute ``ceil(q * n_rows)`` using integer arithmetic, with a minimum of 1."""
    rounded_up = F.expr(
        f"(n_rows * {q.numerator} + {q.denominator - 1}) div {q.denominator}"
    )
    return F.greatest(rounded_up, F.lit(1)).alias("_position")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``n_rows`` and nearest-rank quantiles (the amount at rank ``ceil(q * n_rows)``).

    Keys and amounts must not be null. Rows are counted per distinct amount, then bucketed by the
    amount's square root. Bucket totals locate each target rank, and only its bucket is sorted. Both
    the buckets per group and the distinct amounts per bucket are therefore bounded by the square
    root of the largest amount rather than by the row count.
    """
    value = F.col(amount_col)
    bucket = F.floor(F.signum(value) * F.sqrt(F.abs(value) * 100))
    value_counts = materialize(
        df.groupBy(*group_cols, amount_col)
        .agg(F.count("*").alias("_n"))
        .withColumn("_band", bucket)
    )

    group_window = Window.partitionBy(*group_cols)
    positions = [
        F.struct(F.lit(name).alias("_quantile"), _position(q))
        for name, q in quantiles.items()
    ]
    target_buckets = (
        value_counts.groupBy(*group_cols, "_band")
        .agg(F.sum("_n").alias("_in_band"))
        .withColumns(
            {
                "n_rows": F.sum("_in_band").over(group_window),
                "_below": F.sum("_in_band").over(group_window.orderBy("_band"))
                - F.col("_in_band"),
            }
        )
        .select("*", F.inline(F.array(*positions)))
        .filter((F.col("_position") - F.col("_below")).between(1, F.col("_in_band")))
    )
    cumulative_count = F.col("_below") + F.sum("_n").over(
        Window.partitionBy(*group_cols, "_band", "_quantile").orderBy(amount_col)
    )
    return (
        value_counts.join(target_buckets, [*group_cols, "_band"])
        .withColumn("_reached", cumulative_count)
        .filter(F.col("_reached") >= F.col("_position"))
        .groupBy(*group_cols, "n_rows")
        .agg(
            *(
                F.min(F.when(F.col("_quantile") == name, value)).alias(name)
                for name in quantiles
            )
        )
    )
