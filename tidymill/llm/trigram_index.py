"""A trigram index for finding the candidate documents that might match a regular expression.

The index is partitioned by document rather than by trigram: each row is a *shard* holding about a megabyte
of text and its posting lists. Common trigrams therefore cause no skew, and neither building the index
nor fetching a candidate's text requires a shuffle. Trigrams are taken over UTF-8 bytes with A-Z lowercased.
Queries follow Cox, "Regular Expression Matching with a Trigram Index" (2012).
"""

import re
from collections.abc import Collection, Iterable, Iterator
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.llm.corpus import doc_id, text_or_empty

SHARD_BYTES = 1 << 20

_SHARDS = (
    "docs array<struct<doc_id: long, text: string>>, postings map<int, array<int>>"
)
_MAX_SPELLINGS = 16
_MAX_UNROLLED = 8


class Query(NamedTuple):
    """A Boolean AND (``all``) or OR (``any``) of trigrams and subqueries. An empty ``all`` matches every document."""

    needs: str
    terms: frozenset

    def trigrams(self) -> set[int]:
        return set().union(
            *(
                term.trigrams() if isinstance(term, Query) else {term}
                for term in self.terms
            )
        )


EVERYTHING = Query("all", frozenset())


def regex_to_query(pattern: str) -> Query:
    """Convert a regex to a trigram query that every matching text satisfies, assuming the ``re.ASCII`` flag."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def build_index(docs: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Build index shards with a ``docs`` array and ``postings``, a map from trigram to positions in that array.

    A full index can be stored and reused for any query. An index restricted to the given
    ``trigrams`` is cheaper, but only supports queries over those trigrams.
    """
    shard_bytes = SHARD_BYTES
    selected_trigrams = None if trigrams is None else sorted(trigrams)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.full(1 << 24, selected_trigrams is None)
        trigram_mask[selected_trigrams or []] = True
        for batch in filter(len, batches):
            shard_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // shard_bytes
            )
            _, starts, lengths = np.unique(
                shard_ids, return_index=True, return_counts=True
            )
            for start, length in zip(starts, lengths):
                yield _build_shard(
                    batch.take(np.arange(start, start + length)),
                    trigram_mask,
                    shard_bytes,
                )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(build_shards, _SHARDS)


def candidates(query: Query | int) -> Column:
    """Return the positions within a shard of documents that satisfy ``query``, which must not be ``EVERYTHING``."""
    if not isinstance(query, Query):
        return F.coalesce(
            F.try_element_at("postings", F.lit(query)), F.array().cast("array<int>")
        )
    return reduce(
        F.array_intersect if query.needs == "all" else F.array_union,
        map(candidates, query.terms),
    )


def _build_shard(
    docs: pa.RecordBatch, trigram_mask: np.ndarray, step: int
) -> pa.RecordBatch:
    # The 0xFF separator never occurs in UTF-8, so no query can match a trigram that spans two documents.
    data = np.frombuffer(
        b"\xff".join(docs["text"].cast(pa.binary()).to_pylist()).lower(), np.uint8
    )
    end_offsets = np.cumsum(pc.binary_length(docs["text"]).to_numpy() + 1)
    postings = np.empty(0, np.int64)
    for start in range(0, len(data), step):
        chunk = data[start : start + step + 2].astype(np.int32)
        codes = chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
        hits = np.flatnonzero(trigram_mask[codes])
        doc_positions = np.searchsorted(end_offsets, start + hits, side="right")
        postings = np.union1d(
            postings, codes[hits].astype(np.int64) << 32 | doc_positions
        )

    trigrams, list_starts = np.unique(
        (postings >> 32).astype(np.int32), return_index=True
    )
    posting_lists = pa.ListArray.from_arrays(
        np.append(list_starts, len(postings)), postings.astype(np.int32)
    )
    shard_docs = pa.ListArray.from_arrays(
        [0, len(docs)], pa.StructArray.from_arrays(docs.columns, docs.schema.names)
    )
    return pa.record_batch(
        {
            "docs": shard_docs,
            "postings": pa.MapArray.from_arrays(
                [0, len(trigrams)], trigrams, posting_lists
            ),
        }
    )


def _combine_queries(operator: str, terms: Iterable[Query | int]) -> Query:
    terms = frozenset(terms)
    return (
        EVERYTHING
        if operator == "any" and EVERYTHING in terms
        else Query(operator, terms - {EVERYTHING})
    )


def _as_query(known: set[bytes] | Query) -> Query:
    """Convert the exact set of strings a subpattern matches to a trigram query. Queries are returned unchanged."""
    if isinstance(known, Query):
        return known
    subqueries = (
        _combine_queries(
            "all", (int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        )
        for text in known
    )
    return _combine_queries("any", subqueries)


def _analyze_sequence(items) -> set[bytes] | Query:
    required, exact_strings = [], {b""}
    for item in items:
        analysis = _analyze_item(*item)
        if isinstance(analysis, Query):
            required, exact_strings = [*required, exact_strings, analysis], {b""}
        elif len(exact_strings) * len(analysis) > _MAX_SPELLINGS:
            required, exact_strings = [*required, exact_strings], analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return (
        _combine_queries("all", map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_item(kind, value) -> set[bytes] | Query:
    if kind is syntax.LITERAL:
        return {chr(value).encode(errors="surrogatepass").lower()}
    if kind in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if kind is syntax.RANGE and value[1] - value[0] < _MAX_SPELLINGS:
        return _merge_alternatives(
            [
                _analyze_item(syntax.LITERAL, code_point)
                for code_point in range(value[0], value[1] + 1)
            ]
        )
    if kind is syntax.IN:
        return _merge_alternatives([_analyze_item(*member) for member in value])
    if kind is syntax.BRANCH:
        return _merge_alternatives([_analyze_sequence(branch) for branch in value[1]])
    if kind is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _analyze_sequence(value[3])
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _merge_alternatives([{b""}, _analyze_sequence(body)])
        unrolled = _analyze_sequence(list(body) * min(min_repeats, _MAX_UNROLLED))
        return (
            unrolled
            if min_repeats == max_repeats <= _MAX_UNROLLED
            else _as_query(unrolled)
        )
    return EVERYTHING


def _merge_alternatives(choices: list[set[bytes] | Query]) -> set[bytes] | Query:
    if any(isinstance(choice, Query) for choice in choices):
        return _combine_queries("any", map(_as_query, choices))
    return set().union(*choices)
