"""Shared helpers for corpus operators: document keys, deterministic sampling and row replication."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.operators.joins import lookup_join
from tidymill.plans.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return ``doc_id`` cast to long, regardless of its source integer type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text so that decisions join back to the correct row when ids are null or duplicated."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def typed_literal(value, data_type: str) -> Column:
    """Convert nested Python data to a single literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in the open interval (0, 1) that is stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by key hash. A prefilter limits task output to about twice that many in total."""
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(deterministic_uniform(key) < fraction)
        .orderBy(deterministic_uniform(key))
        .limit(max_rows)
    )


def replicate_rows(
    docs: DataFrame, decisions_df: DataFrame, copies: Column
) -> DataFrame:
    """Replicate or drop rows of ``docs`` according to ``copies``, preserving all columns.

    ``decisions_df`` has one row per row of ``docs``, keyed by ``doc_id`` and ``text_hash``; ``copies`` is an
    aggregate expression evaluated per key. If it changes the row count for a key with multiple rows,
    an arbitrary one of those rows is used for all copies.
    """
    doc_key = F.struct("doc_id", "text_hash").alias("document")
    counts_df = decisions_df.groupBy(doc_key).agg(
        F.count("*").alias("rows"), copies.cast("int").alias("copies")
    )
    changes_df = materialize(counts_df.filter(F.col("rows") != F.col("copies")))

    keyed_df = docs.select(
        F.struct(doc_id(), text_hash()).alias("document"), F.struct("*").alias("row")
    )
    joined_df = lookup_join(
        keyed_df, changes_df, ["document"], "left", stored=True
    ).fillna(1, ["rows", "copies"])
    needs_dedup = (F.col("rows") > 1) & (F.col("copies") > 0)
    if not changes_df.filter(needs_dedup).isEmpty():
        joined_df = joined_df.filter(~needs_dedup).unionByName(
            joined_df.filter(needs_dedup).dropDuplicates(["document"])
        )
    return joined_df.select(
        "row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    ).select("row.*")
