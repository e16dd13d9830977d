"""Streaming jobs for sales files and ledger rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidymill.finance.files import clean_records, get_rejected_files, with_header_status
from tidymill.finance.records import PARTITION_FIELDS, parse_complete_sales
from tidymill.functions.dates import format_month
from tidymill.functions.numbers import money, total
from tidymill.operators.ranking import rank_in_group
from tidymill.sources.snapshots import SnapshotTable
from tidymill.streaming.job import StatefulJob, StreamJob
from tidymill.streaming.totals import batch_transaction_id


class FileIngest(StreamJob):
    """Appends each arriving sales file's cleaned records, exactly once, to a table partitioned by year and month."""

    def records(self) -> SnapshotTable:
        """Return the table of cleaned records, each with its ``file_id``."""
        return SnapshotTable(self.spark, f"{self.location}/records", PARTITION_FIELDS)

    def unusable(self) -> SnapshotTable:
        """Return the table of rejected files and their rejection reasons."""
        return SnapshotTable(self.spark, f"{self.location}/unusable")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._load)

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        self.unusable().append(
            get_rejected_files(with_header_status(files_df)),
            batch_transaction_id(batch_id),
        )
        self.records().append(
            clean_records(files_df, keep=["file_id"], with_others=True),
            batch_transaction_id(batch_id),
        )

    def read(self) -> DataFrame:
        """Return control totals: the record count and sum of signed sales per file, year and month."""
        sales_df = self.records().read().withColumn("sales", money("sales"))
        return sales_df.groupBy("file_id", *PARTITION_FIELDS).agg(
            F.count("*").alias("n_records"), total("sales").alias("sales")
        )


class TopCountries(StatefulJob):
    """Maintains the top three countries by sales per month, handling late and duplicate records.

    A duplicate can arrive arbitrarily late, so every record ID stays in the state store.
    """

    def _ranking(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.location}/ranking")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Unlike dropDuplicates, an aggregation deduplicates before the shuffle, so a heavily duplicated
        # record causes no skew. A record is new if all its occurrences have the same batch timestamp.
        records_df = parse_complete_sales(
            stream_df, "record_id", "month", "country", "sales"
        )
        by_record = records_df.withColumn("batch_time", F.current_timestamp()).groupBy(
            *records_df.columns
        )
        deduplicated_df = by_record.agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        return (
            deduplicated_df.filter("is_new")
            .writeStream.outputMode("update")
            .foreachBatch(self._revise)
        )

    def _revise(self, new_records_df: DataFrame, batch_id: int) -> None:
        ranking_table = self._ranking()
        if ranking_table.has_applied(batch_transaction_id(batch_id)):
            # The state store commits a replayed batch only if the batch is consumed.
            new_records_df.count()
            return
        sales_df = new_records_df.select(
            format_month("month").alias("sale_month"), "country", "sales"
        )
        if ranking_table.version:
            sales_df = sales_df.unionByName(ranking_table.read().drop("top"))
        totals_df = sales_df.groupBy("sale_month", "country").agg(
            total("sales").alias("sales")
        )
        ranking_table.replace(
            None,
            rank_in_group(totals_df, ["sale_month"], "sales"),
            batch_transaction_id(batch_id),
        )

    def read(self, k: int = 3) -> DataFrame:
        return self._ranking().read().filter(F.col("top") <= k)
