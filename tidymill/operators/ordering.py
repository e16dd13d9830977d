"""Running totals and full rankings over groups too large for one task.

A window function processes each group in a single task. These operators instead range-partition
rows into roughly equal partitions, regardless of group boundaries. Each partition is processed
independently, then offset by the group's totals from the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column
from tidymill.operators.joins import lookup_join
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import get_shuffle_partition_count


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named non-null amount.

    ``order_by`` must define a total order within each group. Empty ``group_cols`` treats the table
    as one group, and an amount of ``lit(1)`` produces row numbers.
    """
    # Range boundaries are sampled, so materialize the result to keep them consistent across both reads.
    partition_keys = {
        "_group": F.struct(*group_cols) if group_cols else F.lit(0),
        "_range": F.spark_partition_id(),
    }
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumns(partition_keys)
    )

    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns({name: F.sum(name).over(offset_window) for name in amounts})
        .dropna(subset=list(amounts))
        .select(*partition_keys, F.struct(*amounts).alias("_before"))
    )

    cumulative_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(amount).over(cumulative_window)
        + F.coalesce(F.col("_before")[name], F.lit(0))
        for name, amount in amounts.items()
    }
    # Only one group can span each range boundary, so at most one row per shuffle partition is broadcast.
    return (
        partitioned.join(F.broadcast(offsets), list(partition_keys), "left")
        .repartitionById(get_shuffle_partition_count(df.sparkSession), "_range")
        .withColumns(totals)
        .drop(*partition_keys, "_before")
    )


def full_ranking(
    df: DataFrame, group_cols: Sequence[str], measure: str, name: str = "top"
) -> DataFrame:
    """Rank all rows in each group by descending measure, nulls last. Ties share a rank and leave gaps.

    Distinct values are ranked and joined back, since range partitioning cannot split a large set of ties.
    """
    df = materialize(df)
    value_counts = df.groupBy(*group_cols, measure).agg(F.count("*").alias("_tied"))
    cumulative_counts = running_totals(
        value_counts,
        group_cols,
        [F.desc_nulls_last(measure)],
        {"_up_to": F.col("_tied")},
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(*group_cols, measure).alias("_value")
    ranks = cumulative_counts.select(
        join_key, (F.col("_up_to") - F.col("_tied") + 1).alias(name)
    )
    return lookup_join(df.select("*", join_key), ranks, ["_value"]).select(
        *map(as_column, df.columns), name
    )
