"""Ranks and top-k.

A rank compared with a constant is planned as a group limit before and after the shuffle, so each
task forwards only its own leaders, however large a group is.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column


def rank_in_group(
    frame: DataFrame,
    by: Sequence[str],
    measure: ColumnOrName,
    descending: bool = True,
    nulls_first: bool = False,
    name: str = "top",
) -> DataFrame:
    """Add each row's rank in its group. Ties share a rank and leave gaps.

    Without a limit on the rank, each group is sorted by one task. For groups that grow with the
    data, use :func:`tidymill.operators.ordering.full_ranking`.
    """
    measure = as_column(measure)
    if descending:
        order = measure.desc_nulls_first() if nulls_first else measure.desc_nulls_last()
    else:
        order = measure.asc_nulls_first() if nulls_first else measure.asc_nulls_last()
    return frame.withColumn(name, F.rank().over(Window.partitionBy(*by).orderBy(order)))


def top_k_per_group(
    frame: DataFrame,
    by: Sequence[str],
    measure: ColumnOrName,
    k: int,
    nulls_first: bool = False,
) -> DataFrame:
    """The rows ranked 1 to ``k`` by highest measure, with their rank ``top``. Ties can give more."""
    return rank_in_group(frame, by, measure, nulls_first=nulls_first).filter(
        F.col("top") <= k
    )


def bottom_k_per_group(
    frame: DataFrame,
    by: Sequence[str],
    measure: ColumnOrName,
    k: int,
    nulls_first: bool = False,
) -> DataFrame:
    """As :func:`top_k_per_group`, by lowest measure."""
    return rank_in_group(
        frame, by, measure, descending=False, nulls_first=nulls_first
    ).filter(F.col("top") <= k)


def first_k_per_group(
    frame: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """The first ``k`` rows of each group in a total order, numbered ``row_no`` from 1."""
    row_no = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return frame.withColumn("row_no", row_no).filter(F.col("row_no") <= k)


def latest_per_key(
    frame: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """For each key, the one row that is greatest in the ``version`` columns; null is lowest."""
    return first_k_per_group(
        frame, key, [F.desc_nulls_last(name) for name in version], 1
    ).drop("row_no")


def preview(frame: DataFrame, order: Sequence[ColumnOrName], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order, numbered ``row_no`` from 1, without sorting the rest."""
    return (
        frame.orderBy(*order)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*")
    )
