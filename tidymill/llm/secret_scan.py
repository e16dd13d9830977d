"""Detect credentials in text.

Each rule's regex is converted to a Boolean trigram query. Spark intersects the posting lists, and the
regex runs only on the candidate documents. A rule with no required trigrams falls back to a full scan.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.llm.trigram_index import (
    EVERYTHING,
    build_index,
    candidates,
    regex_to_query,
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret, defined by a Python regex compiled with ``re.ASCII``.

    Matches are leftmost and non-overlapping. The secret is capture group ``group``; if it is shorter
    than ``min_length``, the match is dropped and the search resumes after it. A span covers the secret,
    or the entire match if ``whole_match`` is set (for example, an assignment including its keyword).
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer ([\w.~+/=-]+)", 20, 1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 3, 1),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each row for secrets, returning ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``).

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start, then by
    rule order; spans from different rules may overlap. Texts are never truncated, and null or empty texts
    have no spans. Ids are passed through, so they may be null or duplicated. Empty input returns
    no rows.
    """
    trigrams = set().union(*(regex_to_query(rule.pattern).trigrams() for rule in rules))
    return scan_index(build_index(docs, trigrams), rules)


def scan_index(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Like :func:`scan_secrets`, but scan an existing index covering the rules' trigrams, e.g. a stored full index."""
    queries = {
        f"rule_{i}": regex_to_query(rule.pattern) for i, rule in enumerate(rules)
    }
    candidate_cols = {
        name: candidates(query).alias(name)
        for name, query in queries.items()
        if query != EVERYTHING
    }
    exploded = index.select("docs", *candidate_cols.values()).select(
        *candidate_cols, F.posexplode("docs").alias("place", "doc")
    )
    candidate_flags = [
        (
            F.array_contains(name, F.col("place"))
            if name in candidate_cols
            else F.lit(True)
        )
        for name in queries
    ]
    spans = _extract_verified_spans(
        rules, F.col("doc.text"), F.array(*candidate_flags).cast("array<boolean>")
    )
    return exploded.select("doc.doc_id", spans.alias("spans"))


def _extract_verified_spans(
    rules: Sequence[Rule], text: Column, candidate_flags: Column
) -> Column:
    """Run the regex of each rule whose candidate flag is set and return the matching spans."""
    compiled_rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]

    def find_spans(text: str, flags: list[bool]) -> list[tuple[str, int, int]]:
        spans = [
            (rule.kind, *match.span(0 if rule.whole_match else rule.group))
            for (rule, pattern), is_candidate in zip(compiled_rules, flags)
            if is_candidate
            for match in pattern.finditer(text)
            if match.end(rule.group) - match.start(rule.group) >= rule.min_length
        ]
        return sorted(spans, key=lambda span: span[1])

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def verify_candidates(texts: pa.Array, flags: pa.Array) -> pa.Array:
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
        )
        return pa.array(
            [
                find_spans(text.as_py(), row)
                for text, row in zip(texts, flags.to_pylist())
            ],
            pa.list_(span_type),
        )

    return verify_candidates(text, candidate_flags)
