"""Test near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, find_connected_components
from tidymill.llm import jaccard_join, set_trie, shingles


def is_similar(a: set, b: set, min_percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= min_percent * len(a | b)


def brute_force_groups(texts: list[str], n: int, min_percent: int) -> list[tuple]:
    shingle_sets = []
    for words in (text.encode().lower().split() for text in texts):
        shingle_sets.append(
            {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}
        )
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if is_similar(shingle_sets[a], shingle_sets[b], min_percent)
    ]
    groups = find_connected_components(edges + list(zip(ids, ids)))
    return [
        (i, len(shingle_sets[i]), min(group), len(group))
        for group in groups
        for i in group
    ]


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate clusters and edit chains near the similarity threshold, plus shared-passage and small-vocabulary texts."""
    texts, shared_passage = [], generate_words(rng, 120)
    for cluster_size in [2, 2, 3, 5, 8, 20, 150]:
        cluster = [generate_words(rng, rng.randint(60, 160))]
        while len(cluster) < cluster_size:
            words = list(rng.choice([cluster[0], cluster[-1]]))
            for _ in range(rng.randint(0, 4)):
                edit_pos = rng.randrange(len(words))
                words[edit_pos : edit_pos + rng.randint(0, 2)] = generate_words(
                    rng, rng.randint(0, 1)
                )
            cluster.append(words)
        texts += cluster
    texts += [
        shared_passage + generate_words(rng, rng.randint(0, 30)) for _ in range(50)
    ]
    texts += [rng.choices("ab", k=rng.randint(1, 12)) for _ in range(60)]
    texts += [generate_words(rng, 80) for _ in range(30)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "n, percent, block", [(3, 90, 2_000), (5, 80, 4_000), (1, 45, 400_000)]
)
def test_groups_match_brute_force(spark, small_batches, monkeypatch, n, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    texts = generate_near_duplicates(random.Random(n))
    result = jaccard_join.find_near_duplicate_groups(
        documents(spark, enumerate(texts)), n, percent
    )
    assert_rows_equal(
        result.select("doc_id", "n_shingles", "component_id", "group_size"),
        brute_force_groups(texts, n, percent),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.integers(1, 100),
)
def test_trie_components_match_brute_force(sets, percent):
    paths = [np.array(sorted(elements)) for elements in sets]
    ids = range(len(sets))
    labels = set_trie.merge_similar(
        paths, np.array(list(map(len, sets))), np.array(ids), percent
    )
    edges = [(a, b) for a in ids for b in ids if is_similar(sets[a], sets[b], percent)]
    assert {
        i: min(group) for group in find_connected_components(edges) for i in group
    } == dict(enumerate(labels))


def test_trie_handles_more_sets_than_one_probe_batch():
    paths = [np.arange(start, start + 20) for start in [*range(700), *range(800, 1300)]]
    labels = set_trie.merge_similar(
        paths, np.full(len(paths), 20), np.arange(len(paths)), 90
    )
    assert labels.tolist() == [0] * 700 + [700] * 500


def test_batch_slicing_does_not_split_texts():
    texts = [b"", b"a b", b"long " * (shingles.BYTES_PER_SLICE // 2), b"c", b""]
    batch = pa.record_batch({"utf8": texts})
    slices = list(shingles._slice_batches([batch.slice(0, 0), batch]))
    assert (
        len(slices) > 1 and pa.Table.from_batches(slices)["utf8"].to_pylist() == texts
    )


def test_unrelated_texts_and_exact_duplicates_are_pruned_before_join(spark):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, 400)) for _ in range(20)]
    rows = enumerate([*texts, texts[0], texts[1] + " more"])
    assert shingles.find_singletons(documents(spark, rows), 10**5, 5, 80).count() == 19


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = " ".join(map(str, range(200_000)))
    nine_words = "a b c d e f g h i"
    retained_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, nine_words),
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (None, "nameless"),
        (4, "z"),
    ]
    dropped_rows = [
        (5, nine_words.upper() + "\tj"),
        (4, nine_words),
        (None, nine_words),
        (9, long_text + " end"),
        (2, ""),
    ]
    docs = with_conflicting_columns(documents(spark, retained_rows + dropped_rows))
    assert_rows_equal(
        jaccard_join.drop_near_duplicates(docs, 1, 90),
        [(*row, *CONFLICTING_COLUMNS) for row in retained_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.find_near_duplicate_groups(documents(spark, [])).collect() == []
