"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession

from tidymill.plans.shaping import constant_frame

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "text_hash",
    "score",
    "gains",
    "size",
    "copies",
    "rows",
    "key",
    "weight",
    "group",
    "count",
    "content",
    "tag",
    "digest",
    "number",
    "chunk",
    "encoded",
    "token_ids",
    "spans",
    "notices",
    "_range",
    "_key",
    "a.b",
)


def generate_words(rng: random.Random, n: int) -> list[str]:
    """Generate `n` random words of one to five syllables. Short words are likely to repeat."""
    return [
        "".join(
            rng.choices(["ka", "lo", "mi", "ru", "te", "zo", "é"], k=rng.randint(1, 5))
        )
        for _ in range(n)
    ]


def documents(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame from `rows`, distributed across three partitions."""
    return constant_frame(spark, rows, schema).repartition(3)


def with_conflicting_columns(
    df: DataFrame, column_names=CONFLICTING_COLUMNS
) -> DataFrame:
    """Add the given columns, each containing its own name as a string literal."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in column_names))
