"""Stream readers and base classes for starting and resuming streaming jobs."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidymill.plans.scratch import create_scratch_folder
from tidymill.sources.files import count_files

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream a folder's Parquet files, oldest first, with at most ``files_per_batch`` per micro-batch."""
    # By default Spark would skip a late file whose modification time is over a week behind the newest.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path)


def replay(spark: SparkSession, path: str, n_batches: int = 3) -> DataFrame:
    """Stream an entire Parquet table in roughly ``n_batches`` micro-batches to backfill a job.

    A micro-batch consists of whole files, so a table with too few is first copied into smaller files.
    """
    df = spark.read.parquet(path)
    if count_files(df) < n_batches:
        path = f"{create_scratch_folder(spark, 'replay')}/rows"
        n_partitions = max(1, df.select().rdd.getNumPartitions())
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / (n_batches * n_partitions))
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_parquet_stream(
        spark, path, df.schema, math.ceil(count_files(df) / n_batches)
    )


class StreamJob(ABC):
    """A streaming job with its output and checkpoint in ``location``, which all executors must be able to access."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Define the transformations and sink. Writes must be idempotent because a micro-batch may be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``. If unset, process the available input and stop."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the results."""
        self.start(stream_df).awaitTermination()
        return self.read()


class StatefulJob(StreamJob):
    """A job with per-key state. Unless the session sets a provider, RocksDB stores it on disk, off the heap."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # A query copies the session config at startup, so these defaults only need to be set temporarily.
        conf = stream_df.sparkSession.conf
        defaults = {
            name: value
            for name, value in _ROCKSDB_SETTINGS.items()
            if conf.get(name, None) is None
        }
        for name, value in defaults.items():
            conf.set(name, value)
        try:
            return super().start(stream_df, every)
        finally:
            for name in defaults:
                conf.unset(name)
