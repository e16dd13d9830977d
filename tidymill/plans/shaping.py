"""Query plan adjustments that the optimizer cannot make on its own."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimization barrier so that downstream filters reuse computed columns. Rows are unchanged.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    parses every string twice. It does not push filters through a generator.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than the cluster has cores.

    Intended for expensive per-row work on a few unsplittable files. Larger inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.select().rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def constant_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted parameters, as a local relation that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
