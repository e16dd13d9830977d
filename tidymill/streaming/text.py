"""Streaming word counts over lines of text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidymill.operators.ranking import first_k_per_group
from tidymill.streaming.job import StreamJob
from tidymill.streaming.totals import AggregateStore, batch_transaction_id
from tidymill.text.counting import count_tokens, explode_words


class WordCounts(StreamJob):
    """Keeps a running count of every token."""

    def _counts(self) -> AggregateStore:
        return AggregateStore(
            self.spark, f"{self.location}/counts", ["word"], {"count": F.sum}
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._count)

    def _count(self, lines_df: DataFrame, batch_id: int) -> None:
        self._counts().add(count_tokens(lines_df), batch_transaction_id(batch_id))

    def read(self) -> DataFrame:
        return self._counts().read()


class WordWindows(StreamJob):
    """Tracks the most frequent words in sliding event-time windows.

    Words are counted once, in tumbling panes of one slide interval. Panes are aggregated into
    windows on read, so overlapping windows need no extra storage.
    """

    length, slide = "1 hour", "30 minutes"

    def _panes(self) -> AggregateStore:
        return AggregateStore(
            self.spark,
            f"{self.location}/panes",
            ["pane_start", "word"],
            {"n_uses": F.sum},
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._count)

    def _count(self, lines_df: DataFrame, batch_id: int) -> None:
        words_df = explode_words(
            lines_df, F.window("written_at", self.slide)["start"].alias("pane_start")
        )
        counts_df = words_df.groupBy("pane_start", "word").agg(
            F.count("*").alias("n_uses")
        )
        self._panes().add(counts_df, batch_transaction_id(batch_id))

    def read(self, k: int = 5) -> DataFrame:
        window_start = F.window("pane_start", self.length, self.slide)["start"].alias(
            "window_start"
        )
        windowed_df = self._panes().read().select(window_start, "word", "n_uses")
        counts_df = windowed_df.groupBy("window_start", "word").agg(
            F.sum("n_uses").alias("n_uses")
        )
        return first_k_per_group(
            counts_df, ["window_start"], [F.desc("n_uses"), "word"], k
        )
