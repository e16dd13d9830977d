"""Streaming job for policy exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidymill.policies.exports import EXPORT_ORDER, extract_service_user_pairs
from tidymill.streaming.job import StreamJob
from tidymill.streaming.totals import AggregateStore, batch_transaction_id

_PAIR_KEY = ("service", "user_name")


class PairRegister(StreamJob):
    """Tracks when each service-user pair was first and last seen, and how many exports contain it."""

    def _register(self) -> AggregateStore:
        measures = {"first_seen": F.min, "last_seen": F.max, "n_exports": F.sum}
        return AggregateStore(
            self.spark, f"{self.location}/register", _PAIR_KEY, measures
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._update)

    def _update(self, exports_df: DataFrame, batch_id: int) -> None:
        by_pair = (
            extract_service_user_pairs(exports_df, *EXPORT_ORDER)
            .distinct()
            .groupBy(*_PAIR_KEY)
        )
        time_bounds = F.min("exported_at").alias("first_seen"), F.max(
            "exported_at"
        ).alias("last_seen")
        self._register().add(
            by_pair.agg(*time_bounds, F.count("*").alias("n_exports")),
            batch_transaction_id(batch_id),
        )

    def read(self) -> DataFrame:
        return self._register().read()
