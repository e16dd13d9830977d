"""Table-backed running aggregates for streaming jobs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, SparkSession

from tidymill.operators.merging import MergeOnReadLog
from tidymill.sources.snapshots import TransactionId


def batch_transaction_id(batch_id: int) -> TransactionId:
    """Return the transaction ID that identifies a micro-batch's write to a table."""
    return TransactionId("stream", batch_id)


class AggregateStore(MergeOnReadLog):
    """Stores per-key measures, each merged with an aggregate function such as ``sum``, ``min`` or ``max``.

    Each batch appends its own partial aggregates, so write cost scales with batch size rather than table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        measures: Mapping[str, Callable[[str], Column]],
    ):
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
        super().__init__(
            spark,
            location,
            lambda partials_df: partials_df.groupBy(*keys).agg(*agg_exprs),
        )
