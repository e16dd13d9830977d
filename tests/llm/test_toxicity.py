"""Test toxicity classification on held-out documents. All texts and insults are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, get_test_data_dir
from tidymill.llm import queries, toxicity
from tidymill.plans.shaping import constant_frame

INSULTS = ["grub", "wretch", "lout", "oaf", "knave"]
LABEL_SCHEMA = "doc_id long, toxic int"


def text(rng: random.Random, n_words: int, n_insults: int = 0) -> str:
    words = generate_words(rng, n_words) + rng.choices(INSULTS, k=n_insults)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(i, text(rng, 150, 3 * (i % 5 == 0))) for i in range(400)] + [
        (400, None),
        (None, "nameless"),
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(401)] + [
        (1, None),
        (None, 1),
        (999, 1),
        (0, 0),
    ]
    return toxicity.train(
        with_conflicting_columns(documents(spark, rows + rows[:5])),
        documents(spark, labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_texts_and_detects_toxic_passage_in_long_document(
    spark, model
):
    rng = random.Random(1)
    texts = [text(rng, 200, 4 * (i % 2)) for i in range(40)]
    texts += [text(rng, 100_000), text(rng, 100_000) + " " + text(rng, 60, 4).upper()]
    scores_df = toxicity.score_documents(documents(spark, enumerate(texts)), model)
    assert_rows_equal(
        scores_df.select("doc_id", "rejected"), [(i, i % 2 == 1) for i in range(42)]
    )


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    rng = random.Random(2)
    duplicated_text = text(rng, 200, 4) + " harmless garden lantern"
    rows = [(i, text(rng, 150, 3 * (i % 5 == 0))) for i in range(300)] + [
        (i, f"{duplicated_text} {i}") for i in range(300, 500)
    ]
    labels_df = documents(
        spark, [(i, int(i % 5 == 0 or i >= 300)) for i in range(500)], LABEL_SCHEMA
    )
    held_out_df = documents(
        spark, [(1, "harmless garden lantern"), (2, "oaf lout knave")]
    )
    assert_rows_equal(
        toxicity.drop_toxic(
            held_out_df, toxicity.train(documents(spark, rows), labels_df)
        ).select("doc_id"),
        [(1,)],
    )


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    non_toxic_rows = [(1, None), (2, ""), (None, "kalo"), (3, "?!"), (3, "?!")]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*non_toxic_rows, (4, "Oaf! Knave, lout."), (None, "grub wretch oaf")],
        )
    )
    assert_rows_equal(
        toxicity.drop_toxic(docs, model),
        [(*row, *CONFLICTING_COLUMNS) for row in non_toxic_rows],
    )
    assert (
        toxicity.score_documents(docs, model)
        .filter(F.col("score").between(0, 1))
        .count()
        == 7
    )
    assert toxicity.score_documents(documents(spark, []), model).collect() == []


def test_filter_evaluates_compression_udf_once_without_shuffle(
    spark, sample_dir, model
):
    plan = get_physical_plan(
        toxicity.drop_toxic(queries.read_table(spark, sample_dir, "documents"), model)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)], [(3, 1), (4, 0)]])
def test_keeps_all_documents_when_labels_are_insufficient(spark, labels):
    docs = documents(spark, [(1, "oaf"), (2, "kalo"), (3, None), (4, "")])
    assert (
        toxicity.drop_toxic(
            docs, toxicity.train(docs, constant_frame(spark, labels, LABEL_SCHEMA))
        ).count()
        == 4
    )


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = get_test_data_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    true_positive = F.col("toxic") * F.col("predicted")
    n_true_positives, n_toxic, n_predicted = (
        scores_df.filter("held_out")
        .agg(F.sum(true_positive), F.sum("toxic"), F.sum("predicted"))
        .first()
    )
    assert n_true_positives / n_toxic > 0.8 and n_true_positives / n_predicted > 0.9
