"""Tests for word counts over files, and for approximate vocabulary statistics against exact counts."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, run_sql, to_sorted_tuples
from tidymill.text import counting, queries, sketches
from tidymill.text.duckdb_sql import WORDS


def assert_frequent_words(actual_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.word: row.n_uses for row in actual_rows}
    assert {row.n_total for row in actual_rows} == {total}
    assert {word for word, n in exact_counts.items() if 1000 * n >= total} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert (
            exact_counts[word] >= 0.0009 * total
            and 0 <= estimate - exact_counts[word] <= 0.0001 * total
        )


def test_counts_tokens_across_files(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes(b"Va va  va,\r\n\n   \n")
    (tmp_path / "two.txt").write_bytes(b" va\tva va  ")
    expected = [("Va", 1), ("va", 2), ("va,", 1), ("va\tva", 1), ("", 3)]
    assert_rows_equal(counting.count_tokens_in_files(spark, str(tmp_path)), expected)


def test_frequent_words(spark, data_dir):
    exact_counts = dict(
        to_sorted_tuples(
            run_sql(data_dir, f"SELECT word, count(*) FROM {WORDS} GROUP BY ALL")
        )
    )
    assert_frequent_words(
        queries.approx_frequent_words(spark, data_dir).collect(), exact_counts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    # Generate words exactly at the frequency threshold, words just below it, and unique words.
    word = F.expr("""
        CASE WHEN id % 1000 < 100 THEN 'in' || id % 1000
             WHEN id % 1010 < 101 THEN 'out' || id % 1010
             ELSE 'w' || id END""")
    lines_df = spark.range(0, 600_000, 1, 3).select(word.alias("line_text"))
    assert_frequent_words(
        sketches.estimate_frequent_words(lines_df).collect(),
        dict(counting.count_tokens(lines_df).toPandas().values),
    )


def test_vocabulary_growth(spark, data_dir):
    reference_sql = f"""
        SELECT day, count(*), count(DISTINCT word),
               sum(count(DISTINCT word) FILTER (day = first_day)) OVER (ORDER BY day)::BIGINT
        FROM (SELECT word, written_at::DATE AS day, min(day) OVER (PARTITION BY word) AS first_day FROM {WORDS})
        GROUP BY day"""
    estimates = to_sorted_tuples(queries.approx_vocabulary_growth(spark, data_dir))
    for estimate, exact in zip(
        estimates, to_sorted_tuples(run_sql(data_dir, reference_sql)), strict=True
    ):
        assert estimate[:2] == exact[:2] and estimate[2:] == pytest.approx(
            exact[2:], rel=0.04, abs=2
        )
