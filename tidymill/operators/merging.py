"""Batch merges into snapshot tables. Each merge is atomic and safe to retry."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.operators.ranking import first_k_per_group
from tidymill.plans.scratch import materialize
from tidymill.sources.snapshots import TransactionId, SnapshotTable

MergeFunction = Callable[[DataFrame], DataFrame]

FOLD_EVERY = 32


def insert_missing(
    table: SnapshotTable, batch_df: DataFrame, key: Sequence[str]
) -> None:
    """Insert one row for each non-null key that is not already in the table.

    Rows with the same key must be exact duplicates. They then share a partition, so keys are read
    only from the batch's partitions and no existing file is rewritten.
    """
    inserts = first_k_per_group(batch_df, key, key, 1).drop("row_no")
    if table.version:
        inserts = inserts.join(
            table.read(table.partitions_of(batch_df)).select(*key),
            list(key),
            "left_anti",
        )
    table.append(inserts)


def merge_into(
    table: SnapshotTable,
    batch_df: DataFrame,
    merge_fn: MergeFunction,
    transaction_id: TransactionId | None = None,
) -> None:
    """Overwrite the batch's partitions with ``merge_fn`` applied to their existing and incoming rows.

    Other partitions are neither read nor written. Pass a ``transaction_id`` to make retries
    idempotent if merging the same rows twice would change the result.
    """
    if table.has_applied(transaction_id):
        return
    if not table.version:
        table.append(merge_fn(batch_df), transaction_id)
        return
    batch_df = materialize(batch_df)
    affected_partitions = table.partitions_of(batch_df)
    table.replace(
        affected_partitions,
        merge_fn(
            table.read(affected_partitions).unionByName(
                batch_df, allowMissingColumns=True
            )
        ),
        transaction_id,
    )


def upsert_latest(
    table: SnapshotTable, batch_df: DataFrame, key: Column, time: str, row_id: str
) -> None:
    """Upsert the latest row per key by ``time``, breaking ties by the highest unique ``row_id``.

    Only these columns are used to pick the latest version, so wide rows are never shuffled by key.
    Only partitions containing superseded rows are rewritten.
    """

    def select_versions(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            key.alias("key"), F.struct(time, row_id, *table.partition_by).alias(alias)
        )

    def join_on_row_id(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
        return df.join(
            ids_df.select(F.col(row_id).alias("_id")),
            F.col(row_id) == F.col("_id"),
            how,
        )

    latest_versions = (
        select_versions(batch_df, "new").groupBy("key").agg(F.max("new").alias("new"))
    )
    if not table.version:
        table.append(
            join_on_row_id(batch_df, latest_versions.select("new.*"), "left_semi")
        )
        return
    version_pairs = latest_versions.join(
        select_versions(table.read(), "old"), "key", "left"
    )
    changes = materialize(
        version_pairs.filter(F.col("old").isNull() | (F.col("new") > F.col("old")))
    )
    upserts = changes.select("new.*")
    superseded = changes.filter(F.col("old").isNotNull()).select("old.*")
    affected_partitions = table.partitions_of(superseded)
    unchanged = join_on_row_id(table.read(affected_partitions), superseded, "left_anti")
    table.replace(
        affected_partitions,
        unchanged.unionByName(join_on_row_id(batch_df, upserts, "left_semi")),
    )


class MergeOnReadLog:
    """A log of batches that are appended on write and merged with ``merge_fn`` on read.

    Tiered compaction keeps reads cheap: every ``FOLD_EVERY`` batches are merged into one segment of the
    next tier, as are every ``FOLD_EVERY`` segments of that tier. Write amplification is therefore
    logarithmic, and appends that do not trigger compaction read no existing data.
    """

    def __init__(self, spark: SparkSession, location: str, merge_fn: MergeFunction):
        self._table = SnapshotTable(spark, location, ["tier"])
        self._fold = merge_fn

    def add(self, batch_df: DataFrame, transaction_id: TransactionId) -> None:
        """Append a batch unless its transaction has already been applied."""
        tier = 0
        while (self._table.version + 1) % FOLD_EVERY ** (tier + 1) == 0:
            tier += 1
        lower_tiers = [(str(lower_tier),) for lower_tier in range(tier)]
        if lower_tiers:
            batch_df = self._fold(
                self._table.read(lower_tiers).drop("tier").unionByName(batch_df)
            )
        self._table.replace(
            lower_tiers,
            batch_df.withColumn("tier", F.lit(tier)),
            transaction_id,
            rebalance=False,
        )

    def has_applied(self, transaction_id: TransactionId) -> bool:
        return self._table.has_applied(transaction_id)

    def read(self) -> DataFrame:
        return self._fold(self._table.read().drop("tier"))
