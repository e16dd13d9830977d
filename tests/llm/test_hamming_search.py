"""Test Hamming nearest-neighbour search against a brute-force reference."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_rows_equal
from tidymill.llm import hamming_search, queries

CODE_SCHEMA = "id long, code array<long>"


def brute_force_knn(query_rows, corpus_rows, k: int) -> list[tuple]:
    def find_nearest(query):
        return sorted(
            (sum((a ^ b).bit_count() for a, b in zip(query, code)), i)
            for i, code in corpus_rows
        )[:k]

    return [
        (query_id, rank, i, distance)
        for query_id, query in query_rows
        for rank, (distance, i) in enumerate(find_nearest(query), 1)
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_neighbours_match_brute_force_with_ties_and_skew(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(hamming_search, "BROADCAST_PROBE_BYTES", broadcast_bytes)
    monkeypatch.setattr("tidymill.operators.joins.ROWS_PER_TASK", 50)
    rng = random.Random(0)
    rows = [
        (i, [5, 5, 5] if i % 3 == 0 else [rng.randrange(32) for _ in range(3)])
        for i in range(300)
    ]
    result = hamming_search.find_nearest_codes(
        documents(spark, rows[::7], CODE_SCHEMA),
        documents(spark, rows, CODE_SCHEMA),
        6,
        5,
    )
    assert_rows_equal(result, brute_force_knn(rows[::7], rows, 6))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    vectors = [
        (1, [1.0, 1.0, 1.0]),
        (1, [1.0, 1.0, 1.0]),
        (2, [None, float("nan"), -1.0]),
        (3, [2.0]),
        (None, [2.0]),
    ]
    vectors_df = documents(
        spark, [*vectors, (4, None), (5, [])], "id long, vector array<float>"
    )
    codes = vectors_df.withColumn(
        "code", hamming_search.binarize_vector(F.col("vector"), 2)
    )
    codes = with_conflicting_columns(
        codes, ["query", "rank", "distance", "key", "segment"]
    )
    result = hamming_search.find_nearest_codes(
        codes.filter("id IN (1, 4, 5)"), codes, k=9, segment_bits=2
    )
    assert_rows_equal(
        result, [(1, 1, 1, 0), (1, 2, 3, 2), (1, 3, None, 2), (1, 4, 2, 3)]
    )
    assert hamming_search.find_nearest_codes(codes, codes.limit(0)).collect() == []
    assert hamming_search.find_nearest_codes(codes.limit(0), codes).collect() == []


def test_embedding_search_matches_brute_force(spark, sample_dir):
    embeddings = queries.read_table(spark, sample_dir, "embeddings").collect()
    rows = [
        (row.vec_id, np.packbits(np.array(row.embedding) > 0).tolist())
        for row in embeddings
    ]
    expected = brute_force_knn([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert_rows_equal(queries.nearest_embeddings(spark, sample_dir), expected)
