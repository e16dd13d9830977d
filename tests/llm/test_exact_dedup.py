"""Test exact deduplication against a pure-Python reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from tests.support import assert_rows_equal
from tidymill.llm import exact_dedup


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_partitions(spark, keep, best):
    rng = random.Random(1)
    prefix = "the same long opening, " * 5
    texts = [prefix + "hot"] * 300 + [
        prefix + str(rng.randrange(60)) for _ in range(150)
    ]
    texts += ["é", "é", "a\0", "a"]
    rng.shuffle(texts)
    canonical_ids = {
        text: best(i for i, other in enumerate(texts) if other == text)
        for text in set(texts)
    }
    group_sizes = Counter(texts)
    result = exact_dedup.find_exact_duplicates(
        documents(spark, enumerate(texts)), keep=keep
    ).drop("text_hash")
    assert_rows_equal(
        result,
        [
            (i, canonical_ids[text], group_sizes[text], i == canonical_ids[text])
            for i, text in enumerate(texts)
        ],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, small_limits):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (None, "b"),
        (4, long_text),
        (5, long_text + "y"),
        (5, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(docs).drop("text_hash"),
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 3, True),
            (3, 3, 3, False),
            (None, 3, 3, False),
        ]
        + [(None, None, 1, True), (4, 4, 2, True), (5, 5, 1, True), (5, 4, 2, False)],
    )
    retained_rows = [
        (1, None),
        (3, "a"),
        (None, "b"),
        (4, long_text),
        (5, long_text + "y"),
    ]
    assert_rows_equal(
        exact_dedup.drop_exact_duplicates(docs),
        [(*row, *CONFLICTING_COLUMNS) for row in retained_rows],
    )


def test_deduplicates_on_normalized_text(spark):
    docs = documents(spark, [(1, " Two\n words"), (2, "two words"), (3, "twowords")])
    assert_rows_equal(
        exact_dedup.drop_exact_duplicates(
            docs, exact_dedup.fold_case_and_spacing
        ).select("doc_id"),
        [(1,), (3,)],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_text_key", lambda content: F.left(content, F.lit(1))
    )
    result = exact_dedup.find_exact_duplicates(
        documents(spark, [(i, f"a{i % 3}") for i in range(90)])
    )
    assert_rows_equal(
        result.drop("text_hash"), [(i, i % 3, 30, i < 3) for i in range(90)]
    )


def test_skewed_duplicate_group_is_spread_across_range_partitions(spark):
    duplicates = spark.range(4_000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("content")
    )
    assert (
        max(
            row["count"]
            for row in exact_dedup._partition_by_range(duplicates)
            .groupBy("range")
            .count()
            .collect()
        )
        < 1_500
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).collect() == []
