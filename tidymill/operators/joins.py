"""Equi-joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tidymill.functions.columns import as_column
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import constant_frame, get_shuffle_partition_count

BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 2_000_000

# Only the hottest keys are salted. Any other key accounts for under 1/10,000 of the work and is joined unsalted.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS_PER_KEY = 10_000
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate uncompressed size by scanning the rows. Nested values count as four times their JSON size."""
    row_size = F.lit(16 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        value = as_column(field.name)
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_size += F.coalesce(
                F.octet_length(F.to_json(value)).cast("long") * 4, F.lit(0)
            )
        elif isinstance(field.dataType, (StringType, BinaryType)):
            row_size += F.coalesce(F.octet_length(value), F.lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join a fact table to a lookup table of unknown size.

    The lookup is materialized and measured first. Up to ``BROADCAST_BYTES``, it is broadcast to avoid
    shuffling the facts; larger lookups use :func:`salted_join`, with the same result. Set ``stored`` to
    skip materialization if the lookup is already materialized or cheap to derive from a stored table.
    """
    lookup = lookup if stored else materialize(lookup)
    if measure_size_bytes(lookup) <= BROADCAST_BYTES:
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting keys that produce over ``ROWS_PER_TASK`` rows to spread them across tasks.

    A hot key's rows are split into salt buckets, and each left/right bucket pair is joined separately.
    Both inputs are read once to find the hot keys and once to join, so materialize expensive ones.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    key_hash = _key_hash(left, right, on)
    salt_counts = [
        (hash_value, *_choose_salt_counts(n_left, n_right, how))
        for hash_value, n_left, n_right in _find_hot_keys(left, right, key_hash)
    ]
    if not salt_counts:
        return _shuffled_join(left, right, on, how)

    hot_keys = F.broadcast(
        constant_frame(
            left.sparkSession, salt_counts, "_key long, _height int, _width int"
        )
    )
    n_left_salts = F.coalesce("_height", F.lit(1))
    n_right_salts = F.coalesce("_width", F.lit(1))

    def add_salt(
        df: DataFrame, n_salts: Column, n_replicas: Column, combined_salt: Column
    ) -> DataFrame:
        # The partition ID spreads duplicate rows across salts and, unlike a random number, is stable on retry.
        hashable_cols = [
            as_column(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
        return (
            df.join(hot_keys, key_hash == F.col("_key"), "left")
            .withColumn("_piece", F.pmod(row_hash, n_salts))
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
            .select(*map(as_column, df.columns), combined_salt.alias("_cell"))
        )

    salt, replica_id = F.col("_piece"), F.col("_copy")
    salted_left = add_salt(
        left, n_left_salts, n_right_salts, salt * n_right_salts + replica_id
    )
    salted_right = add_salt(
        right, n_right_salts, n_left_salts, replica_id * n_right_salts + salt
    )
    return _shuffled_join(salted_left, salted_right, [*on, "_cell"], how).drop("_cell")


def _shuffled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Force a sort-merge join, since Spark underestimates exploded inputs and many-to-many outputs.

    The hint prevents a broadcast, and the explicit partition count prevents AQE from coalescing partitions.
    """
    n_partitions = get_shuffle_partition_count(left.sparkSession)
    return left.repartition(n_partitions, *on).join(
        right.repartition(n_partitions, *on).hint("merge"), list(on), how
    )


def _key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key after casting to common types, so that hashes match on both sides."""
    common_schema = left.select(*on).union(right.select(*on)).schema
    return F.xxhash64(
        *(as_column(field.name).cast(field.dataType) for field in common_schema)
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, key_hash: Column
) -> list[tuple[int, int, int]]:
    """Return the hash and left/right row counts of keys whose join size exceeds ``ROWS_PER_TASK``."""
    tagged_keys = left.select(
        key_hash.alias("key"), F.lit(True).alias("is_left")
    ).union(right.select(key_hash, F.lit(False)))
    counts = tagged_keys.groupBy("key").agg(
        F.greatest(F.count_if("is_left"), F.lit(1)).alias("n_left"),
        F.greatest(F.count_if(~F.col("is_left")), F.lit(1)).alias("n_right"),
    )
    estimated_rows = F.col("n_left").cast("double") * F.col("n_right")
    return (
        counts.filter(estimated_rows > ROWS_PER_TASK)
        .orderBy(estimated_rows.desc())
        .limit(_MAX_HOT_KEYS)
        .collect()
    )


def _choose_salt_counts(n_left: int, n_right: int, how: str) -> tuple[int, int]:
    """Choose a key's left and right salt counts to minimize row replication.

    Only inner joins can split the right side; other join types need each left row to see all its matches.
    """
    n_buckets = min(math.ceil(n_left * n_right / ROWS_PER_TASK), _MAX_SALTS_PER_KEY)
    if how != "inner":
        return min(n_buckets, n_left), 1
    n_left_salts = min(
        n_buckets, max(1, round(math.sqrt(n_buckets * n_left / n_right)))
    )
    return n_left_salts, math.ceil(n_buckets / n_left_salts)
