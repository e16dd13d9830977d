"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql
from tidymill.cli import QUERIES


def get_reference_sql(name):
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.duckdb_sql"), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
JOIN_QUERIES = [
    "ledger_file_audit",
    "monthly_product_ranks",
    "product_sales_outliers",
    "survey_answers_labelled",
    "policy_path_overlaps",
    "policy_similar_users",
    "word_pair_count",
    "file_keywords",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_query_matches_reference_sql_above_broadcast_threshold(
    spark, awkward_dir, small_limits, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL] + JOIN_QUERIES
)
def test_query_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
