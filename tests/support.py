"""Test helpers for comparing results and injecting job failures."""

import math
import os
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tidymill.sources.filesystem import Location


def get_test_data_dir(name: str) -> str:
    """Return the path of the named data directory under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically by value."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error does not reorder them."""

    def sort_key(row):
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(a, b) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(a, float) and b is not None
        else a == b
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query result."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
            for f in table.schema
        ]

    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert_rows_equal(actual, to_sorted_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(edges) -> set[frozenset]:
    """Return the connected components of a small graph."""
    component_by_node = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, component_by_node.values()))


class Stopped(Exception):
    """Raised to simulate a job crash."""


def stopping_before_publish(skip: int = 0):
    """Allow ``skip`` commits, then fail the next after it writes data files but before it publishes its manifest."""
    return _patch_publish_failure(skip, published=False)


def stopping_after_publish(skip: int = 0):
    """Allow ``skip`` commits, then fail the job immediately after the next commit is published."""
    return _patch_publish_failure(skip, published=True)


def _patch_publish_failure(skip: int, published: bool):
    original_publish = Location.publish
    call_counter = count()

    def publish_with_failure(*args):
        should_fail = next(call_counter) >= skip
        if published or not should_fail:
            original_publish(*args)
        if should_fail:
            raise Stopped

    return patch.object(Location, "publish", publish_with_failure)
