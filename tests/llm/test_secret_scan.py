"""Compare the indexed secret scan with a brute-force regex scan. All credentials are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan
from tidymill.llm import queries, secret_scan, trigram_index
from tidymill.llm.secret_scan import Rule

PATTERNS = [
    "abc",
    "(?i)AbC[de]",
    "ab(c|de)a",
    "a(bc)+d",
    "(ab){2,}c?d",
    "abc|d",
    "a.c[^a]bcd",
    r"\babc(?=d)",
    "(?:abc)*dea",
    "éab",
    "[a-c]{3}d",
    "(abc)?e",
    "(?:ab|cd){2}",
    r"(a)\1bcd",
    "ab(?!cd)ce",
    "(?u:(?i:kab))",
]


def collect_spans_by_id(scanned_df) -> dict:
    return {
        row.doc_id: [tuple(span) for span in row.spans] for row in scanned_df.collect()
    }


def brute_force_spans(text: str, rules) -> list[tuple]:
    matches = [
        (rule, match)
        for rule in rules
        for match in re.finditer(rule.pattern, text, re.ASCII)
    ]
    valid_matches = [
        (rule, match)
        for rule, match in matches
        if len(match[rule.group]) >= rule.min_length
    ]
    spans = [
        (rule.kind, *match.span(0 if rule.whole_match else rule.group))
        for rule, match in valid_matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_restricted_and_persisted_indexes_find_all_matches(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(trigram_index, "SHARD_BYTES", 50)
    rng = random.Random(0)
    rules = [Rule(pattern, pattern) for pattern in PATTERNS]
    fragments = ["a", "b", "c", "d", "e", "ab", "abc", "ABC", "é", " ", "\u212a"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    docs = documents(spark, enumerate(texts))
    expected = {i: brute_force_spans(text, rules) for i, text in enumerate(texts)}
    assert collect_spans_by_id(secret_scan.scan_secrets(docs, rules)) == expected
    trigram_index.build_index(docs).write.parquet(str(tmp_path / "index"))
    assert (
        collect_spans_by_id(
            secret_scan.scan_index(spark.read.parquet(str(tmp_path / "index")), rules)
        )
        == expected
    )


def test_candidates_require_all_trigrams_of_one_regex_alternative(spark):
    docs = documents(
        spark, enumerate(["tok ken", "TOKEN", "api_key", "ken oke tok", "api key"])
    ).coalesce(1)
    candidates_col = trigram_index.candidates(
        trigram_index.regex_to_query("token|api_?key")
    )
    doc_ids, positions = (
        trigram_index.build_index(docs).select("docs.doc_id", candidates_col).first()
    )
    assert sorted(doc_ids[position] for position in positions) == [1, 2, 3]


@pytest.mark.parametrize("rule", secret_scan.RULES, ids=lambda rule: rule.kind)
def test_only_hex_rule_requires_full_scan(rule):
    assert (trigram_index.regex_to_query(rule.pattern) == trigram_index.EVERYTHING) == (
        rule.kind == "hex"
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    cases = {
        None: ("😀 Token='" + "ab" * 12, [("assign", 2, 33), ("hex", 9, 33)]),
        1: (None, []),
        2: ("", []),
        # The first match is below the minimum length but still consumes the second keyword.
        3: ("token=token: abcdefgh ſecret=abcdefgh " + "f" * 23, []),
        4: ("z" * 3_000_000 + "AKIA" + "Q" * 16, [("access", 3_000_000, 3_000_020)]),
        5: ("see ftp://user:not-real@example.org", [("url_password", 15, 23)]),
    }
    rows = [(i, text) for i, (text, _) in cases.items()]
    scanned_df = secret_scan.scan_secrets(
        with_conflicting_columns(documents(spark, rows + rows[:2]))
    )
    assert (
        collect_spans_by_id(scanned_df) == {i: spans for i, (_, spans) in cases.items()}
        and scanned_df.count() == 8
    )
    assert secret_scan.scan_secrets(documents(spark, [])).collect() == []


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    cases = [
        ("password=abcdef", (1, 0, 0), "assign:0:15"),
        ("password = 'abcde'", (0, 0, 0), ""),
        (
            '😀 "API_Key" : "AKIA' + "Q" * 16 + '"',
            (1, 1, 0),
            "assign:3:35,access:15:35",
        ),
        ("0" * 23 + "apikey=uvwxyz", (1, 0, 1), "hex:0:24,assign:23:36"),
    ]
    documents(spark, enumerate(text for text, _, _ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (i, *counts, sha256(spans.encode()).hexdigest(), spans)
        for i, (_, counts, spans) in enumerate(cases)
    ]
    assert_rows_equal(queries.secret_spans(spark, str(tmp_path)), expected)


def test_scans_entire_corpus_without_shuffle(spark, sample_dir):
    result = queries.secret_spans(spark, sample_dir)
    expected = {
        doc.doc_id: ",".join(
            ":".join(map(str, span))
            for span in brute_force_spans(doc.text, secret_scan.RULES)
        )
        for doc in queries.read_table(spark, sample_dir, "documents").collect()
    }
    assert dict(
        result.select("doc_id", "spans").collect()
    ) == expected and "Exchange" not in get_physical_plan(result)
