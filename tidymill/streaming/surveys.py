"""Streaming jobs for survey responses, labelled using a static mapping sheet."""

import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from tidymill.functions.text import label
from tidymill.sources.snapshots import SnapshotTable
from tidymill.streaming.job import StatefulJob, StreamJob
from tidymill.streaming.totals import AggregateStore, batch_transaction_id
from tidymill.surveys.long_form import to_long
from tidymill.surveys.questionnaire import ID_COLUMNS, Questionnaire
from tidymill.surveys.ratings import Ratings


class SurveyJob(StreamJob):
    """Base class for survey response jobs. ``mapping`` must not change between runs that share a ``location``."""

    def __init__(self, spark: SparkSession, location: str, mapping: DataFrame):
        super().__init__(spark, location)
        self.mapping = mapping


class LongAnswers(SurveyJob):
    """Appends the non-null answers for mapped questions to a Parquet folder, without state or a shuffle."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        long_df = to_long(
            stream_df,
            Questionnaire.resolve(self.mapping, stream_df),
            ids=("row_id", *ID_COLUMNS),
        )
        answered_df = long_df.where(F.col("value").isNotNull())
        return answered_df.writeStream.format("parquet").option(
            "path", f"{self.location}/answers"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/answers")


class BrandScores(SurveyJob, StatefulJob):
    """Updates mean ratings incrementally as newer exports of a response supersede older ones.

    Each batch looks up only its own responses and applies the delta between their new and retracted
    ratings to the scores. The state for a response holds its current version and the one from its first batch.
    Each later batch containing the response stores the then-current version so that the next can retract it.
    """

    def _scores(self) -> AggregateStore:
        measures = {"n_ratings": F.sum, "points": F.sum}
        return AggregateStore(
            self.spark, f"{self.location}/scores", ["brand", "attribute"], measures
        )

    def _repeats(self) -> SnapshotTable:
        """Return the table of each batch's previously seen responses, with their rating grids as of that batch."""
        return SnapshotTable(self.spark, f"{self.location}/repeats", ["batch"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        key = label("response_id")
        ratings = Ratings.of(stream_df.where(key.isNotNull()), self.mapping)
        export_time = F.timestamp_diff(
            "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "exported_at"
        ).alias("time")
        versions_df = ratings.per_response(
            key.alias("response_id"), export_time, "row_id"
        )

        def update_scores(batch_df: DataFrame, batch_id: int) -> None:
            score_store = self._scores()
            txn_id = batch_transaction_id(batch_id)
            if score_store.has_applied(txn_id):
                # The state store commits a replayed batch only if the batch is consumed.
                batch_df.count()
                return
            batch_df.persist(StorageLevel.DISK_ONLY)
            try:
                history = self._repeats()
                history.append(
                    batch_df.where("is_repeat").select(
                        "response_id", "batch", "grid", "replaces"
                    ),
                    txn_id,
                )
                newer_df = batch_df.where("is_newer").select("grid", "withdrawn")
                changes_df = newer_df.unionByName(
                    _read_superseded_versions(history, batch_id),
                    allowMissingColumns=True,
                )
                score_store.add(_compute_rating_deltas(changes_df, ratings), txn_id)
            finally:
                batch_df.unpersist()

        return (
            _flag_newer_versions(versions_df)
            .writeStream.outputMode("update")
            .foreachBatch(update_scores)
        )

    def read(self) -> DataFrame:
        scores_df = self._scores().read().where(F.col("n_ratings") > 0)
        return scores_df.withColumn(
            "mean_rating", F.col("points") / F.col("n_ratings")
        ).drop("points")


def _flag_newer_versions(versions_df: DataFrame) -> DataFrame:
    """Return the current ``grid`` of each response in a ``batch``, with ``is_newer`` set if that batch supplied it.

    ``is_repeat`` flags responses seen in an earlier batch. For a newer version in a response's second batch,
    ``withdrawn`` holds the grid to retract. In later batches, ``replaces`` is the ID of the batch that stored it.
    """
    order_cols = ["time", "row_id"]

    def deduplicate_responses(record_batches):
        """Keep each response's latest version per Arrow batch, so re-exports cause no hot keys in the shuffle."""
        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        for record_batch in record_batches:
            keys = record_batch.select(["response_id", *order_cols]).to_pandas()
            latest = record_batch.take(
                keys.sort_values(order_cols)
                .drop_duplicates("response_id", keep="last")
                .index.to_numpy()
            )
            yield latest.append_column("batch", pa.repeat(batch_id, latest.num_rows))

    deduplicated_df = versions_df.mapInArrow(
        deduplicate_responses,
        StructType([*versions_df.schema, StructField("batch", LongType())]),
    )
    negated_batch = -F.col("batch")
    # Repartition first, or the aggregation would sort all of a file's grids in the task that reads it.
    by_response = deduplicated_df.repartition("response_id").groupBy("response_id")
    state_df = by_response.agg(
        F.max(F.struct(*order_cols, negated_batch, "batch", "grid")).alias("current"),
        F.max(F.struct(negated_batch, *order_cols, "grid")).alias("first"),
        F.sort_array(F.collect_set("batch"), asc=False).alias("batches"),
    )
    latest_batch = F.get("batches", 0)
    n_batches = F.size("batches")
    is_newer = F.col("current.batch") == latest_batch
    return state_df.select(
        "response_id",
        latest_batch.alias("batch"),
        "current.grid",
        is_newer.alias("is_newer"),
        (n_batches > 1).alias("is_repeat"),
        F.when(is_newer & (n_batches == 2), F.col("first.grid")).alias("withdrawn"),
        F.when(is_newer & (n_batches > 2), F.get("batches", 1)).alias("replaces"),
    )


def _read_superseded_versions(history: SnapshotTable, batch_id: int) -> DataFrame:
    """Return the stored grids a batch retracts as ``withdrawn``, reading only the partitions that contain them."""
    updates_df = history.read([(str(batch_id),)]).where(F.col("replaces").isNotNull())
    keys_df = updates_df.select("response_id", F.col("replaces").alias("batch"))
    superseded_df = history.read(history.partitions_of(keys_df)).join(
        keys_df, keys_df.columns, "left_semi"
    )
    return superseded_df.select(F.col("grid").alias("withdrawn"))


def _compute_rating_deltas(changes_df: DataFrame, ratings: Ratings) -> DataFrame:
    """Compute the net change (new minus retracted) in rating count and points per brand and attribute."""
    signed_df = changes_df.select(
        F.stack(F.lit(2), F.lit(1), "grid", F.lit(-1), "withdrawn").alias(
            "sign", "grid"
        )
    )
    exploded_df = signed_df.select(
        "sign", F.posexplode("grid").alias("position", "rating")
    ).where(F.col("rating") > 0)
    deltas_df = exploded_df.groupBy("position").agg(
        F.sum("sign").alias("n_ratings"),
        F.sum(F.col("sign") * F.col("rating")).alias("points"),
    )
    return ratings.named(
        deltas_df.select(*ratings.grid_position("position"), "n_ratings", "points")
    )
