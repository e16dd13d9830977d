"""Tests that each streaming job matches its batch equivalent after a mid-batch failure and restart."""

import os
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    stopping_after_publish,
    stopping_before_publish,
    to_sorted_tuples,
)
from tidymill.finance import files, trends
from tidymill.functions.numbers import money
from tidymill.functions.text import label
from tidymill.operators.ranking import first_k_per_group, latest_per_key
from tidymill.plans.shaping import constant_frame
from tidymill.policies.exports import extract_service_user_pairs
from tidymill.sources.datasets import load, table_path
from tidymill.streaming.finance import FileIngest, TopCountries
from tidymill.streaming.job import read_parquet_stream, replay
from tidymill.streaming.policies import PairRegister
from tidymill.streaming.surveys import BrandScores, LongAnswers, SurveyJob
from tidymill.streaming.text import WordCounts, WordWindows
from tidymill.surveys import queries as survey_queries
from tidymill.surveys.ratings import Ratings
from tidymill.text.counting import count_tokens, explode_words


def file_totals(table, _):
    return (
        files.clean_records(table, ["file_id"])
        .groupBy("file_id", "year", "month_number")
        .agg(F.count("*"), F.sum(money("sales")))
    )


def top_countries(table, _):
    return (
        trends.compute_rank_changes(table.distinct())
        .select("sale_month", "country", "sales", "sales_rank")
        .filter("sales_rank <= 3")
    )


def brand_scores(table, mapping):
    valid_df = table.withColumn("response_id", label("response_id")).dropna(
        subset="response_id"
    )
    ratings = Ratings.of(
        latest_per_key(valid_df, ["response_id"], ["exported_at", "row_id"]), mapping
    )
    return (
        ratings.named(ratings.long())
        .groupBy("brand", "attribute")
        .agg(F.count("*"), F.avg("rating"))
    )


def pair_register(table, _):
    grouped_pairs = extract_service_user_pairs(
        table, "export_id", "exported_at"
    ).groupBy("service", "user_name")
    return grouped_pairs.agg(
        F.min("exported_at"), F.max("exported_at"), F.count_distinct("export_id")
    )


def word_windows(table, _):
    counts_df = (
        explode_words(table, "written_at")
        .groupBy(F.window("written_at", "1 hour", "30 minutes"), "word")
        .count()
    )
    return first_k_per_group(
        counts_df.select("window.start", "word", "count"),
        ["start"],
        [F.desc("count"), "word"],
        5,
    )


@pytest.mark.parametrize("stopping", [stopping_before_publish, stopping_after_publish])
@pytest.mark.parametrize(
    "kind, name, changes_before_stop, in_one_batch",
    [
        (FileIngest, "ledger_files", 3, file_totals),
        (TopCountries, "ledger_rows", 1, top_countries),
        (BrandScores, "survey_responses", 1, brand_scores),
        (BrandScores, "survey_responses", 2, brand_scores),
        (BrandScores, "survey_responses", 3, brand_scores),
        (BrandScores, "survey_responses", 5, brand_scores),
        (PairRegister, "policy_exports", 1, pair_register),
        (WordCounts, "text_lines", 2, lambda table, _: count_tokens(table)),
        (WordWindows, "text_lines", 1, word_windows),
    ],
)
def test_restarted_job_matches_batch_result(
    spark,
    awkward_dir,
    tmp_path,
    monkeypatch,
    stopping,
    kind,
    name,
    changes_before_stop,
    in_one_batch,
):
    monkeypatch.setattr("tidymill.operators.merging.FOLD_EVERY", 2)
    source_df = load(spark, awkward_dir, name)
    mapping_df = load(spark, awkward_dir, "survey_mapping")

    def run_job():
        job = (
            kind(spark, str(tmp_path), mapping_df)
            if issubclass(kind, SurveyJob)
            else kind(spark, str(tmp_path))
        )
        return job.catch_up(
            read_parquet_stream(
                spark,
                table_path(awkward_dir, name),
                source_df.schema,
                files_per_batch=1,
            )
        )

    with stopping(changes_before_stop), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_job()
    assert_rows_equal(run_job(), to_sorted_tuples(in_one_batch(source_df, mapping_df)))


def test_brand_scores_use_latest_responses_without_python_state(spark, tmp_path):
    schema = "row_id long, exported_at timestamp_ntz, response_id string, q1 string"
    mapping_df = constant_frame(
        spark, [("quiet", "q1")], "attribute string, North string"
    )
    job = BrandScores(spark, f"{tmp_path}/job", mapping_df)
    input_dir = f"{tmp_path}/arrivals"

    def ingest_and_get_scores(*responses):
        rows = [
            (row_id, datetime(2023, 1, day), *rest) for row_id, day, *rest in responses
        ]
        constant_frame(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        query = job.start(read_parquet_stream(spark, input_dir, schema))
        query.awaitTermination()
        assert [state.operatorName for state in query.lastProgress.stateOperators] == [
            "stateStoreSave"
        ]
        return to_sorted_tuples(job.read().select("n_ratings", "mean_rating"))

    # Synthetic responses: (row ID, export day, response ID, answer).
    assert ingest_and_get_scores(
        (1, 2, "a", "1"), (1, 2, "a", "1"), (2, 2, "b", "2"), (3, 2, None, "5")
    ) == [(2, 1.5)]
    assert ingest_and_get_scores(
        (4, 3, "a", "5"), (5, 3, " a ", "3"), (6, 1, "b", "5"), (7, 3, " ", "5")
    ) == [(2, 2.5)]
    assert ingest_and_get_scores() == [(2, 2.5)]
    assert ingest_and_get_scores((5, 3, "a", "3"), (8, 4, "b", "4")) == [(2, 3.5)]
    assert ingest_and_get_scores((9, 5, "a", None)) == [(1, 4.0)]
    with stopping_after_publish(), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        ingest_and_get_scores((10, 6, "a", "1"), (11, 6, "b", "not sure"))
    assert ingest_and_get_scores() == [(1, 1.0)]


def test_replay_streams_all_rows_in_multiple_batches(spark, data_dir, tmp_path):
    stream_df = replay(spark, table_path(data_dir, "text_lines"))
    batch_sizes = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.option("checkpointLocation", str(tmp_path)).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == load(spark, data_dir, "text_lines").count()
    )


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    job = WordCounts(spark, f"{tmp_path}/job")
    input_dir.mkdir()
    for name, mtime in [("recent", 1_700_000_000), ("old", 1_600_000_000)]:
        pq.write_table(pa.table({"line_text": [name]}), input_dir / name)
        os.utime(input_dir / name, (mtime, mtime))
        job.catch_up(read_parquet_stream(spark, str(input_dir), "line_text string"))
    assert_rows_equal(job.read(), [("recent", 1), ("old", 1)])


def test_long_answers_processes_only_new_files_on_restart(spark, awkward_dir, tmp_path):
    responses_df = load(spark, awkward_dir, "survey_responses")
    input_dir = f"{tmp_path}/arrivals"
    job = LongAnswers(
        spark, f"{tmp_path}/job", load(spark, awkward_dir, "survey_mapping")
    )
    for condition in ("row_id >= 100", "row_id < 100"):
        responses_df.filter(condition).write.mode("append").parquet(input_dir)
        job.catch_up(
            read_parquet_stream(
                spark, input_dir, responses_df.schema, files_per_batch=2
            )
        )
    expected_df = (
        survey_queries.survey_answers_labelled(spark, awkward_dir)
        .dropna(subset="brand")
        .drop("question")
    )
    assert_rows_equal(
        job.read().select(expected_df.columns), to_sorted_tuples(expected_df)
    )


def test_file_ingest_preserves_extra_columns_and_reports_invalid_files(
    spark, awkward_dir, tmp_path
):
    files_df = load(spark, awkward_dir, "ledger_files")
    job = FileIngest(spark, str(tmp_path))
    job.catch_up(
        read_parquet_stream(
            spark, table_path(awkward_dir, "ledger_files"), files_df.schema
        )
    )
    expected_df = (
        files.audit_files(files_df).filter("status != 'ok'").select("file_id", "status")
    )
    assert_rows_equal(
        job.unusable().read().select(expected_df.columns), to_sorted_tuples(expected_df)
    )
    assert ("order__desk", "desk") in to_sorted_tuples(
        job.records().read().select(F.explode(files.OTHER_COLUMNS))
    )


def test_running_job_updates_ranking_and_preserves_session_conf(spark, tmp_path):
    schema = "record_id long, country string, net_sales string, sale_year string, month_number string"
    (tmp_path / "arrivals").mkdir()
    original_conf = spark.conf.getAll
    job = TopCountries(spark, f"{tmp_path}/job")
    query = job.start(
        read_parquet_stream(spark, f"{tmp_path}/arrivals", schema),
        every="100 milliseconds",
    )

    def ingest_and_get_top_country(*sales):
        rows = [(*sale, "2021", "1") for sale in sales]
        constant_frame(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/arrivals"
        )
        for _ in range(2):
            query.processAllAvailable()
        return to_sorted_tuples(job.read(k=1).select("country", "sales"))

    try:
        assert ingest_and_get_top_country(
            (1, "Aland", "5"), (1, "Aland", "5"), (2, "Bland", "4")
        ) == [("Aland", Decimal(5))]
        assert ingest_and_get_top_country((1, "Aland", "5"), (3, "Bland", "2")) == [
            ("Bland", Decimal(6))
        ]
        assert "rocksdb" in str(query.recentProgress).lower()
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
