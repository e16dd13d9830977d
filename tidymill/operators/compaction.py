"""Compaction of the small files produced by repeated appends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymill.operators.joins import lookup_join
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import get_shuffle_partition_count
from tidymill.sources.snapshots import SnapshotTable


def compact(table: SnapshotTable, rows_per_file: int = 2_000_000) -> DataFrame:
    """Atomically compact each partition's small files into files of about ``rows_per_file`` rows.

    Whole files are bin-packed with one output file per bin, so a partition's file count never
    grows. Large partitions are split across tasks, and those with nothing to compact are skipped.
    Returns ``files_before`` and ``files_after`` for each partition.
    """
    partition_cols = table.partition_by
    file_path = F.col("_metadata.file_path").alias("_file")
    row_offset = F.sum("_rows").over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("_rows"), "_file")
    ) - F.col("_rows")
    file_stats = (
        table.read()
        .groupBy(*partition_cols, file_path)
        .agg(F.count("*").alias("_rows"))
    )
    file_stats = materialize(
        file_stats.withColumn("_bin", F.floor(row_offset / rows_per_file))
    )
    file_counts = file_stats.groupBy(*partition_cols).agg(
        F.count("*").alias("files_before"),
        F.count_distinct("_bin").alias("files_after"),
    )

    partitions_to_compact = table.partitions_of(
        file_counts.filter(F.col("files_after") < F.col("files_before"))
    )
    if partitions_to_compact:
        binned = lookup_join(
            table.read(partitions_to_compact).select("*", file_path),
            file_stats.select("_file", "_bin"),
            ["_file"],
        )
        # Consecutive IDs send a table partition's bins to separate tasks; hashing the bins could collide.
        n_shuffle_partitions = max(
            get_shuffle_partition_count(table.spark),
            file_stats.agg(F.max("_bin")).first()[0] + 1,
        )
        partition_id = F.pmod(
            F.hash(F.struct(*partition_cols)) + F.col("_bin"),
            F.lit(n_shuffle_partitions),
        ).cast("int")
        table.replace(
            partitions_to_compact,
            binned.repartitionById(n_shuffle_partitions, partition_id).drop(
                "_file", "_bin"
            ),
            rebalance=False,
        )
    return file_counts
