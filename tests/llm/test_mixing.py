"""Test source mixing against hand-computed targets."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from tests.support import assert_rows_equal, to_sorted_tuples
from tidymill.llm import mixing

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "weights, share, expected",
    [
        # "B" hits its epoch cap immediately, and redistributing its excess caps "a" too.
        ((5, 2, 1), 1.0, [30, 180, 790 / 6, 790 * 5 / 6]),
        ({"a": 1, None: 3}, 0.4, [0, 100, 0, 300]),
        ((1,), 9.0, [30, 180, 1380, 1410]),
    ],
)
def test_targets_are_proportional_to_weights_up_to_epoch_cap(
    spark, weights, share, expected
):
    sizes = [("B", 10), ("a", 60), ("é", 460), (None, 470)]
    targets = mixing.compute_source_targets(
        documents(spark, sizes, "source string, source_size long"), weights, share, 3
    )
    assert_rows_equal(
        targets, [(*size, float(target)) for size, target in zip(sizes, expected)]
    )


def test_allocates_full_epochs_then_samples_remainder_by_quality(spark):
    rng = random.Random(0)
    rows = [
        (i, "word " * rng.randint(1, 20), "hot" if i % 3 else "cold")
        for i in range(900)
    ]
    quality = documents(
        spark, [(i, 10.0) for i in range(0, 900, 2)], "doc_id long, weight double"
    )
    weights = {"hot": 2, "cold": 3}
    plan = mixing.plan_mix(
        documents(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA), weights, quality
    )

    within_tolerance = F.abs(F.sum("taken") - F.max("target")) <= 10
    favours_high_quality = (
        F.avg(F.when(F.col("doc_id") % 2 == 0, F.col("copies")))
        > F.avg("copies") + 0.15
    )
    summary = plan.groupBy("source").agg(
        F.min("copies"), F.max("copies"), within_tolerance, favours_high_quality
    )
    assert_rows_equal(summary, [("hot", 0, 1, True, True), ("cold", 1, 2, True, True)])
    assert_rows_equal(
        mixing.plan_mix(
            documents(spark, rows[::-1], DOCUMENT_WITH_SOURCE_SCHEMA).repartition(5),
            weights,
            quality,
        ),
        to_sorted_tuples(plan),
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, small_limits):
    rows = [
        (1, None, "a"),
        (2, "x\x0by\u00a0z", "a"),
        (None, "w " * 300_000, None),
        (3, "r", "b"),
        (3, "r", "b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, "", "wordless")], DOCUMENT_WITH_SOURCE_SCHEMA)
    )
    quality = documents(
        spark,
        [(1, None), (2, 0.0), (3, -1.0), (3, 2.0), (None, 1.0)],
        "doc_id long, weight double",
    )
    plan = mixing.plan_mix(docs, [1], quality, budget_share=5.0, max_epochs=2)
    expected = [
        (1, 0, 0),
        (2, 2, 4),
        (None, 300_000, 600_000),
        (3, 1, 2),
        (3, 1, 2),
        (4, 0, 0),
    ]
    assert_rows_equal(plan.select("doc_id", "size", "taken"), expected)
    assert_rows_equal(
        mixing.apply_mix(docs, plan), [(*row, *CONFLICTING_COLUMNS) for row in rows * 2]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.plan_mix(
            documents(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA), (5, 2, 1)
        ).collect()
        == []
    )
