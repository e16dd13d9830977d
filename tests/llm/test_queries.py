"""Test corpus queries against their SQL equivalents, and the pipeline end to end."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, generate_words, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, to_sorted_tuples
from tidymill.llm import byte_bpe, duckdb_sql, queries
from tidymill.plans.scratch import materialize

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copies, duckdb_sql.EXACT_DUPLICATES),
        (queries.near_copies, duckdb_sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, 200)) for _ in range(30)]
    rows = [(i, text, "abc"[i % 3]) for i, text in enumerate(texts)] + [
        (30, None, None),
        (None, "nameless", "a"),
    ]
    # Synthetic insults to trigger the toxicity filter.
    rows += [
        (40, "stupid idiot, pathetic moron, worthless loser, clown, scum, trash", "a")
    ]
    rows += [(41, texts[0], "b"), rows[1], (42, "", "a"), (43, texts[2] + " more", "c")]
    results = [
        with_conflicting_columns(documents(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA))
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = results

    assert all(result.dtypes == raw.dtypes for result in results[:-1])
    assert_rows_equal(raw.exceptAll(non_toxic).select("doc_id"), [(40,)])
    assert_rows_equal(
        non_toxic.exceptAll(exact_deduped).select("doc_id"), [(41,), (1,), (42,)]
    )
    assert_rows_equal(exact_deduped.exceptAll(near_deduped).select("doc_id"), [(43,)])
    source_counts = dict(
        mixed.filter("doc_id < 30").groupBy("source").count().collect()
    )
    assert (
        source_counts["a"] in (18, 19)
        and source_counts["b"] in (7, 8)
        and source_counts["c"] == 4
    )
    decoded = byte_bpe.decode(
        encoded, byte_bpe.Vocabulary.read(queries.BPE_RANKS_FILE)
    ).select("doc_id", "decoded")
    assert_rows_equal(
        decoded,
        to_sorted_tuples(
            mixed.select("doc_id", F.coalesce("text", F.lit("")).cast("binary"))
        ),
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    documents(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
