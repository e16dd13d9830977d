"""Word shingling and a cheap prefilter for texts that provably have no near duplicate.

A text is a *singleton* if more of its shingles are exclusive to it than the similarity threshold
allows. For a typical text this can be proven without counting every shingle, by sampling those whose
hash falls in a fixed fraction of the hash range. The sample fraction only affects how many singletons
are detected; all other texts go on to the similarity join.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

POSTINGS_PER_BUCKET = 1_000_000
BYTES_PER_SLICE = 8 << 20

_MIN_BUCKETS = 256
# Fraction of shingles to sample on top of the fraction the threshold allows to be unmatched.
_EXTRA_FRACTION = 0.1
# An owner id packs the text's tag into the high bits and its shingle count into this many low bits.
_SIZE_BITS = 24
_MULTIPLE_OWNERS = 0
_POSTING_DTYPE = [("shingle", "<u4"), ("owner", "<i8")]
_PACKED_SCHEMA = "bucket int, packed binary"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes, after lowercasing A-Z and splitting on ASCII whitespace."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = word_hashes[: max(len(word_hashes) - shingle_words + 1, 1)]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes = np.sort(hashes)
    return hashes[_run_starts(hashes)]


def with_shingles(
    df: DataFrame, text: Column, shingle_words: int, *keep_cols: Column | str
) -> DataFrame:
    """Select ``keep_cols`` and add ``shingles``, the :func:`shingle_hashes` of non-null ``text`` as an array of longs."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            shingle_sets = [
                shingle_hashes(text.as_py(), shingle_words).view(np.int64)
                for text in batch["utf8"]
            ]
            yield batch.drop_columns(["utf8"]).append_column(
                "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    input_df = df.select(*keep_cols, text.cast("binary").alias("utf8"))
    return input_df.mapInArrow(
        add_shingles,
        StructType(list(input_df.schema)[:-1]).add("shingles", ArrayType(LongType())),
    )


def short_text_hash(text: Column) -> Column:
    """Return a truncated hash of the text as ``tag``. Collisions are possible."""
    return F.shiftright(F.xxhash64(text), _SIZE_BITS).alias("tag")


def find_singletons(
    texts: DataFrame, total_bytes: int, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return ``tag`` and ``n_shingles`` for the proven singletons in a ``text`` column of about ``total_bytes``.

    The result is only valid for tags that map to one distinct text; exact duplicates are fine. Postings
    are deduplicated by shingle within each batch and packed into size-bounded buckets for the shuffle.
    """
    sample_fraction = min(1 - min_percent / 100 + _EXTRA_FRACTION, 1.0)
    # A word and its separator take at least two bytes.
    n_buckets = max(
        _MIN_BUCKETS, int(total_bytes / 2 * sample_fraction / POSTINGS_PER_BUCKET)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
        for batch in _slice_batches(batches):
            sizes, samples = [], []
            for text in batch["utf8"]:
                hashes = shingle_hashes(text.as_py(), shingle_words)
                sizes.append(len(hashes))
                samples.append(
                    hashes[(hashes <= max_hash) & (len(hashes) < 1 << _SIZE_BITS)]
                )
            owners = np.repeat(
                batch["tag"].to_numpy() << _SIZE_BITS | sizes, list(map(len, samples))
            )
            shingles, owners = _resolve_shingle_owners(np.concatenate(samples), owners)
            postings = np.rec.fromarrays(
                [shingles.astype(np.uint32), owners], dtype=_POSTING_DTYPE
            )
            yield _pack((shingles >> 32) % n_buckets, postings)

    def emit_exclusive_owners(bucket: pa.Table) -> pa.Table:
        postings = _unpack(bucket, _POSTING_DTYPE)
        _, owners = _resolve_shingle_owners(postings["shingle"], postings["owner"])
        owners = owners[owners != _MULTIPLE_OWNERS]
        return pa.table(_pack((owners >> _SIZE_BITS) % n_buckets, owners))

    def select_singletons(bucket: pa.Table) -> pa.Table:
        owners, n_exclusive = np.unique(_unpack(bucket, np.int64), return_counts=True)
        sizes = owners & (1 << _SIZE_BITS) - 1
        is_singleton = 100 * (sizes - n_exclusive) < min_percent * sizes
        return pa.table(
            {
                "tag": owners[is_singleton] >> _SIZE_BITS,
                "n_shingles": sizes[is_singleton],
            }
        )

    text = F.col("text")
    postings = texts.select(
        short_text_hash(text), text.cast("binary").alias("utf8")
    ).mapInArrow(emit_postings, _PACKED_SCHEMA)
    exclusive_owners = postings.groupBy("bucket").applyInArrow(
        emit_exclusive_owners, _PACKED_SCHEMA
    )
    return exclusive_owners.groupBy("bucket").applyInArrow(
        select_singletons, "tag long, n_shingles long"
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield row slices with about ``BYTES_PER_SLICE`` of ``utf8`` each, since hashes use more memory than the text."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["utf8"]).to_numpy())
        for start, stop in pairwise(
            [*_run_starts(end_offsets // BYTES_PER_SLICE), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start.nonzero()[0]


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and their owners, using ``_MULTIPLE_OWNERS`` for shared shingles."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = _run_starts(shingles)
    has_single_owner = np.minimum.reduceat(owners, starts) == np.maximum.reduceat(
        owners, starts
    )
    return shingles[starts], np.where(
        has_single_owner, owners[starts], _MULTIPLE_OWNERS
    )


def _pack(buckets: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Serialize the values into one binary row per bucket."""
    order = np.argsort(buckets)
    buckets = buckets[order].astype(np.int32)
    starts = _run_starts(buckets)
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order].tobytes())]
    packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch({"bucket": buckets[starts], "packed": packed})


def _unpack(table: pa.Table, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table["packed"].to_pylist()), dtype)
