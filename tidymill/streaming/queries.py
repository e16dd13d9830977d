"""Queries that replay an entire table from a data folder through a streaming job and return its final results."""

from pyspark.sql import DataFrame, SparkSession

from tidymill.plans.scratch import create_scratch_folder
from tidymill.sources.datasets import load, table_path
from tidymill.streaming.finance import FileIngest, TopCountries
from tidymill.streaming.job import StreamJob, replay
from tidymill.streaming.policies import PairRegister
from tidymill.streaming.surveys import BrandScores, LongAnswers
from tidymill.streaming.text import WordCounts, WordWindows


def _run_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    kind: type[StreamJob],
    *fixed_inputs: DataFrame
) -> DataFrame:
    job = kind(spark, create_scratch_folder(spark, "stream"), *fixed_inputs)
    return job.catch_up(replay(spark, table_path(data_dir, table)))


def stream_financial_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming sales file exactly once and return the table's control totals per file."""
    return _run_job(spark, data_dir, "ledger_files", FileIngest)


def stream_monthly_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly top three countries by sales from a stream with late and duplicate records."""
    return _run_job(spark, data_dir, "ledger_rows", TopCountries)


def stream_survey_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot incoming responses into labelled, non-null answers in long format."""
    return _run_job(
        spark,
        data_dir,
        "survey_responses",
        LongAnswers,
        load(spark, data_dir, "survey_mapping"),
    )


def stream_brand_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand scores incrementally, using the latest export of each response."""
    return _run_job(
        spark,
        data_dir,
        "survey_responses",
        BrandScores,
        load(spark, data_dir, "survey_mapping"),
    )


def stream_policy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each service-user pair was first and last seen in a stream of exports."""
    return _run_job(spark, data_dir, "policy_exports", PairRegister)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running token counts over a stream of text lines."""
    return _run_job(spark, data_dir, "text_lines", WordCounts)


def stream_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in each sliding one-hour event-time window."""
    return _run_job(spark, data_dir, "text_lines", WordWindows)
