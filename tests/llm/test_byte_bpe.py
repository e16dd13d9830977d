"""Test chunked BPE encoding against unchunked tiktoken output, and round-trip decoding."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_rows_equal
from tidymill.llm import byte_bpe, queries


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(queries.BPE_RANKS_FILE)


def make_reference_encoder(vocabulary: byte_bpe.Vocabulary):
    ranks = vocabulary.ranks
    pattern = vocabulary.pattern
    encoding = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize(
    "pattern", [byte_bpe.SPLIT_PATTERN, r"\p{N}{1,3}| ?\p{L}+|\s+(?!\S)|\s+|."]
)
def test_chunk_boundaries_do_not_change_token_ids(spark, vocabulary, pattern):
    vocabulary = byte_bpe.Vocabulary(vocabulary.ranks, pattern)
    rng = random.Random(0)
    fragments = ["the", " a", "'ll", "'", "re", "!'s", "12", "é", "😀", "<|endoftext|>"]
    fragments += [" ", "  ", "\n", "\n\n", " ", "\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(200)]
    texts += [
        "a " + "1234567" * 40 + " b c d e f",
        "go " * 30 + "z" * 100 + " on" * 30,
        " " * 200,
        "x" * 24,
        "y " * 24,
    ]
    reference_encode = make_reference_encoder(vocabulary)
    encoded = byte_bpe.encode(
        documents(spark, enumerate(texts)), vocabulary, chunk_chars=24, overlap_chars=20
    )
    expected = [
        (i, reference_encode(text), len(reference_encode(text)) // 4, text.encode())
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(byte_bpe.decode(encoded, vocabulary), expected)


def test_typical_text_is_split_at_every_chunk_boundary(spark):
    chunks = byte_bpe._split_into_chunks(
        documents(spark, [(1, "some words " * 100)]), 100, 30
    )
    assert (
        byte_bpe._align_chunks(chunks, byte_bpe.SPLIT_PATTERN, 100, 30)
        .filter("text != ''")
        .count()
        == 10
    )


def test_fallback_merge_for_large_pieces_matches_tiktoken(vocabulary):
    rng = random.Random(1)
    reference_encode = make_reference_encoder(vocabulary)
    for word in (
        "".join(rng.choices("aaetheriné", k=rng.randint(1, 300))) for _ in range(200)
    ):
        assert np.array(
            byte_bpe._merged(word.encode(), vocabulary.ranks), "<u4"
        ).tobytes() == reference_encode(word)


def test_typical_text_after_failed_chunk_alignment_avoids_fallback_merge(
    vocabulary, monkeypatch
):
    monkeypatch.delattr(byte_bpe, "_merged")
    remainder = "z" * 1_000 + " many short words," * 20_000
    assert byte_bpe._make_encoder(vocabulary.ranks, vocabulary.pattern)(
        remainder
    ) == make_reference_encoder(vocabulary)(remainder)


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary):
    long_text = "many short words, " * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a\0b"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (4, long_text),
        (4, long_text + "!"),
    ]
    rows += [(None, "ab" * 150_000), (5, " " * 1_200_000 + "x")]
    encoded = byte_bpe.encode(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )
    decoded = byte_bpe.decode(encoded, vocabulary).select("doc_id", "decoded")
    assert_rows_equal(decoded, [(i, (text or "").encode()) for i, text in rows])
    assert (
        byte_bpe.decode(
            byte_bpe.encode(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, vocabulary):
    ids = np.array([vocabulary.ranks[b"a"], 50_256, 4_000_000_000], "<u4").tobytes()
    encoded = documents(spark, [(None,), (ids,)], "token_ids binary")
    assert_rows_equal(
        byte_bpe.decode(encoded, vocabulary).select("decoded"), [(b"",), (b"a",)]
    )


def test_corpus_encoding_matches_tiktoken(spark, sample_dir, vocabulary):
    reference_encode = make_reference_encoder(vocabulary)
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    expected = [
        (
            doc.doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(doc.text.encode()).hexdigest(),
        )
        for doc in docs
        for ids in [reference_encode(doc.text)]
    ]
    assert_rows_equal(queries.token_digests(spark, sample_dir), expected)
