"""Byte-level BPE encoding and decoding, with long documents distributed across tasks.

Long documents are split into overlapping chunks that are pre-tokenized independently. A chunk may start
in the middle of a pre-token, but it agrees with the previous chunk from their first shared boundary onward.
These boundaries (the ``seam`` column) become split points: the resulting segments are encoded separately
and concatenated. If two chunks share no boundary, for example inside a very long word, the remaining text
is encoded as one segment. Documents that fit in a single chunk are neither split nor shuffled.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, the format trainers read.
"""

import base64
import heapq
import os
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidymill.llm.corpus import doc_id, text_hash, text_or_empty

# Pre-tokenization pattern used by the 50k-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID = "<u4"
# A boundary this close to the end of a chunk may be an artifact of chunking.
_END_MARGIN = 8
# Longer whitespace runs could overflow the stack in tiktoken's pre-tokenizer; longer words could stall its merges.
_LONGEST_DIRECT_RUN = 100_000
_LONG_RUN = r"\s{64,}|\S{64,}"
_ROWS_AT_ONCE = 256


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks (also used as token ids), plus the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a ``.tiktoken`` rank file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as rank_file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, rank_file)
                },
                pattern,
            )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    Regardless of chunk size, the result matches encoding the whole text at once without special tokens.
    Null or empty text yields no tokens. Duplicate rows and rows with a null id are preserved, and empty
    input returns no rows. ``round_trip`` also applies :func:`decode` in the same process.
    """
    if not _END_MARGIN < overlap_chars <= chunk_chars:
        raise ValueError(
            f"overlap_chars must be over {_END_MARGIN} and at most chunk_chars"
        )
    ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    is_long = F.length(text_or_empty()) > chunk_chars
    empty_prefix = F.array().cast("array<binary>").alias("encoded")

    chunks_df = _split_into_chunks(docs.filter(is_long), chunk_chars, overlap_chars)
    segments_df = _align_chunks(
        chunks_df, vocabulary.pattern, chunk_chars, overlap_chars
    ).repartition("document", "number")
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("number", "token_ids", "rest"))
    ).alias("parts")
    reassembled_df = (
        _finalize_token_ids(
            segments_df.select("*", empty_prefix), ranks, vocabulary.pattern
        )
        .groupBy("document", "rows")
        .agg(sorted_parts)
        .select("document.doc_id", "parts", F.explode(F.sequence(F.lit(1), "rows")))
        .select(
            "doc_id",
            F.array_join("parts.rest", "").alias("text"),
            F.col("parts.token_ids").alias("encoded"),
        )
    )
    texts_df = (
        docs.filter(~is_long)
        .select(doc_id(), text_or_empty(), empty_prefix)
        .union(reassembled_df)
    )
    n_tokens = (F.octet_length("token_ids") / np.dtype(_ID).itemsize).cast("long")
    return _finalize_token_ids(
        texts_df, ranks, vocabulary.pattern, round_trip
    ).withColumn("n_tokens", n_tokens)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column of concatenated raw bytes.

    The bytes are valid UTF-8 only if the ids represent complete characters. Null ``token_ids`` are treated
    as empty, and out-of-vocabulary ids, such as special tokens, are skipped.
    """
    ranks = encoded_df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    input_df = encoded_df.drop("decoded")
    return input_df.mapInArrow(
        lambda batches: _decode_batches(batches, ranks),
        _with_binary_field(input_df.schema, "decoded"),
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    id_to_token = {rank: token for token, rank in ranks.value.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(rank, b"") for rank in range(unknown_id + 1)], pa.binary()
    )
    for batch in _slice_batches(batches):
        packed_ids = batch["token_ids"].fill_null(b"")
        ids = np.frombuffer(b"".join(packed_ids.to_pylist()), _ID)
        end_offsets = np.cumsum(pc.binary_length(packed_ids).to_numpy()) // ids.itemsize
        row_tokens = pa.ListArray.from_arrays(
            np.append(0, end_offsets), tokens.take(np.minimum(ids, unknown_id))
        )
        yield batch.append_column("decoded", pc.binary_join(row_tokens, pa.scalar(b"")))


def _with_binary_field(schema: StructType, name: str) -> StructType:
    return StructType(list(schema)).add(name, "binary")


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into small slices to avoid holding a full batch's output in memory."""
    return (
        batch.slice(start, _ROWS_AT_ONCE)
        for batch in batches
        for start in range(0, len(batch), _ROWS_AT_ONCE)
    )


def _split_into_chunks(
    docs: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split documents into numbered chunks shuffled across the cluster, with the duplicate count in ``rows``."""
    doc_key = F.struct(doc_id(), text_hash()).alias("document")
    bodies = F.regexp_extract_all(
        text_or_empty(), F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0
    ).alias("bodies")
    overlapping = F.transform(
        "bodies",
        lambda body, i: F.concat_ws(
            "", body, F.substring(F.get("bodies", i + 1), 1, overlap_chars)
        ),
    )
    chunks_df = docs.select(doc_key, bodies).select(
        "document", F.posexplode(overlapping).alias("number", "chunk")
    )
    return chunks_df.groupBy("document", "number", "chunk").agg(
        F.count("*").alias("rows")
    )


def _align_chunks(
    chunks_df: DataFrame, pattern: str, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Trim each chunk to the ``text`` between its split points, or defer it to ``rest`` if its end is unverified."""

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def find_overlap_boundaries(texts: pa.Array) -> pa.Array:
        offsets_type = pa.list_(pa.int32())
        boundaries = [
            _find_pretoken_boundaries(text.as_py(), pattern, chunk_chars, overlap_chars)
            for text in texts
        ]
        return pa.array(
            boundaries, pa.struct([("head", offsets_type), ("tail", offsets_type)])
        )

    doc_window = Window.partitionBy("document").orderBy("number")
    first_shared_boundary = F.array_min(
        F.array_intersect(F.lag("boundaries.tail").over(doc_window), "boundaries.head")
    )
    # A split point is verified only if all preceding split points are.
    is_verified = F.count("seam").over(doc_window) == F.col("number") + 1
    split_points_df = (
        chunks_df.withColumn("boundaries", find_overlap_boundaries("chunk"))
        .withColumn(
            "seam", F.when(F.col("number") == 0, 0).otherwise(first_shared_boundary)
        )
        .withColumn("start", F.when(is_verified, F.col("seam")))
        .withColumn("stop", F.lead("start").over(doc_window) + chunk_chars)
    )
    start = F.coalesce("start", F.lit(0))
    has_stop = F.col("stop").isNotNull()
    segment = F.substring(
        "chunk", start + 1, F.coalesce("stop", F.lit(chunk_chars)) - start
    )
    text = F.when(has_stop, segment).otherwise("")
    remainder = F.when(~has_stop, segment).otherwise("")
    return split_points_df.select(
        "document", "number", "rows", text.alias("text"), remainder.alias("rest")
    )


def _find_pretoken_boundaries(
    chunk: str, pattern: str, chunk_chars: int, overlap_chars: int
) -> tuple[list[int], list[int]]:
    """Return the pre-token boundaries in a chunk's head and tail overlaps, relative to the start of each."""

    def is_safe_boundary(offset: int) -> bool:
        # Whitespace splitting depends on lookahead, and regex engines disagree on newly assigned Unicode characters.
        context = chunk[max(offset - _END_MARGIN, 0) : offset + 1]
        return not chunk[offset - 1].isspace() and "Cn" not in map(
            unicodedata.category, context
        )

    ends = np.fromiter(
        (match.end() for match in regex.finditer(pattern, chunk)), np.int64
    )
    ends = ends[ends <= len(chunk) - _END_MARGIN]
    head, tail = (
        list(filter(is_safe_boundary, ends[mask].tolist()))
        for mask in (ends < overlap_chars, ends >= chunk_chars)
    )
    return head, [offset - chunk_chars for offset in tail]


def _finalize_token_ids(
    df: DataFrame, ranks: Broadcast, pattern: str, round_trip: bool = False
) -> DataFrame:
    """Encode ``text`` and append it to the ``encoded`` prefix, replacing both columns with ``token_ids``."""
    schema = _with_binary_field(df.drop("encoded", "text").schema, "token_ids")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in _slice_batches(batches):
            encoder = encoder or _make_encoder(ranks.value, pattern)
            rows = zip(batch["encoded"].to_pylist(), batch["text"].to_pylist())
            token_ids = pa.array(
                [b"".join([*prefix, encoder(text)]) for prefix, text in rows],
                pa.binary(),
            )
            yield batch.drop_columns(["encoded", "text"]).append_column(
                "token_ids", token_ids
            )

    if round_trip:
        return df.mapInArrow(
            lambda batches: _decode_batches(encode_batches(batches), ranks),
            _with_binary_field(schema, "decoded"),
        )
    return df.mapInArrow(encode_batches, schema)


def _make_encoder(ranks: dict[bytes, int], pattern: str) -> Callable[[str], bytes]:
    encoding = tiktoken.Encoding(
        "pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_text(text: str) -> bytes:
        if not _has_oversized_run(text):
            return np.array(encoding.encode_ordinary(text), _ID).tobytes()
        pre_tokens = (match[0].encode() for match in regex.finditer(pattern, text))
        return np.fromiter(
            (rank for pre_token in pre_tokens for rank in _merged(pre_token, ranks)),
            _ID,
        ).tobytes()

    return encode_text


def _has_oversized_run(text: str) -> bool:
    if len(text) <= _LONGEST_DIRECT_RUN:
        return False
    return any(
        run.end() - run.start() > _LONGEST_DIRECT_RUN
        for run in regex.finditer(_LONG_RUN, text)
    )


def _merged(data: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token of any length by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if data in ranks:
        return [ranks[data]]
    size = len(data)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = []

    def push_candidate(left: int) -> None:
        if (
            left >= 0
            and ends[left] < size
            and (pair := data[left : ends[ends[left]]]) in ranks
        ):
            heapq.heappush(
                merge_heap, (ranks[pair], left, ends[left], ends[ends[left]])
            )

    for start in range(size):
        push_candidate(start)
    while merge_heap:
        _, left, right, end = heapq.heappop(merge_heap)
        if ends[left] == right and ends[right] == end:
            ends[left], ends[right], prev_starts[end] = end, None, left
            push_candidate(prev_starts[left])
            push_candidate(left)
    return [ranks[data[start:end]] for start, end in enumerate(ends) if end]
