"""Text queries over a data directory containing the ``text_lines`` and ``documents`` datasets."""

from pyspark.sql import DataFrame, SparkSession

from tidymill.plans.shaping import ensure_min_parallelism
from tidymill.sources.datasets import load
from tidymill.text import counting, sketches


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "text_lines")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token with its line id and position."""
    return counting.tokenize(_load_lines(spark, data_dir))


def words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per file, omitting files with no words."""
    return (
        counting.explode_words(_load_lines(spark, data_dir), "file_id")
        .groupBy("file_id")
        .count()
    )


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occurrence count and document frequency of each word per language."""
    return counting.count_document_words(
        ensure_min_parallelism(load(spark, data_dir, "documents"))
    )


def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each bigram (pair of adjacent words)."""
    return counting.count_word_pairs(_load_lines(spark, data_dir))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per file by TF-IDF score."""
    return counting.extract_keywords(_load_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for words that account for at least 0.1% of all occurrences."""
    return sketches.estimate_frequent_words(_load_lines(spark, data_dir))


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct word counts."""
    return sketches.estimate_vocabulary_growth(_load_lines(spark, data_dir))
