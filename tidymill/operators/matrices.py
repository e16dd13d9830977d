"""Aggregations computed as matrix products, such as co-occurrence counts and covariances.

Comparing all pairs of entries with a self-join multiplies the row count by the square of the vector
length. A matrix product over each batch gives the same sums without generating the pairs, and each
task shuffles only a small table of partial aggregates.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName


def sum_over_batches(
    df: DataFrame,
    vector: ColumnOrName,
    aggregate_batch: Callable[[np.ndarray], Sequence[np.ndarray]],
    axes: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum the results of ``aggregate_batch`` over batches of equal-length integer vectors.

    ``aggregate_batch`` takes a matrix with one vector per row and returns one integer-valued array per
    measure, each with one dimension per axis. The result has a row for each cell with at least one
    nonzero measure. Totals are integers, so they do not depend on partitioning or row order.
    """
    names = [*axes, *measures]

    def aggregate_partition(batches):
        totals = None
        for batch in batches:
            if batch.num_rows:
                matrix = (
                    batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                )
                batch_totals = np.stack(aggregate_batch(matrix)).astype(np.int64)
                totals = batch_totals if totals is None else totals + batch_totals
        if totals is not None:
            nonzero_indices = np.nonzero(totals.any(axis=0))
            columns = [index.astype(np.int32) for index in nonzero_indices] + [
                measure[nonzero_indices] for measure in totals
            ]
            yield pa.record_batch(columns, names=names)

    schema = ", ".join(
        [f"{name} int" for name in axes] + [f"{name} long" for name in measures]
    )
    partial_sums = df.select(vector).mapInArrow(aggregate_partition, schema)
    return partial_sums.groupBy(*axes).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


MOMENTS = ("n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")


def pairwise_moments(df: DataFrame, vector: ColumnOrName) -> DataFrame:
    """Compute ``MOMENTS`` for each pair of vector indices ``x`` and ``y``, over rows where both are present.

    Entries must be small integers, with 0 marking a missing value.
    """

    def compute_moments(matrix):
        values = matrix.astype(np.float64)
        present = (values != 0).astype(np.float64)
        sums = values.T @ present
        sums_of_squares = (values**2).T @ present
        return (
            present.T @ present,
            sums,
            sums.T,
            sums_of_squares,
            sums_of_squares.T,
            values.T @ values,
        )

    return sum_over_batches(df, vector, compute_moments, ["x", "y"], MOMENTS)


def collect_dense_arrays(cells: DataFrame, shape: Sequence[int]) -> list[np.ndarray]:
    """Collect aggregated cells to the driver as one dense array per measure; ``shape`` bounds the result size.

    The leading columns are axis indices and the rest are measures. Missing cells default to 0.
    """
    arrays = np.zeros((len(cells.columns) - len(shape), *shape))
    for row in cells.collect():
        arrays[(slice(None), *row[: len(shape)])] = row[len(shape) :]
    return list(arrays)
