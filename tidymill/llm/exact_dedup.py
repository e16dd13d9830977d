"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes equal texts
adjacent, and each row is compared in full with the previous row. Equality never relies on a hash.

Boundary keys are short regardless of text length: a byte prefix, a hash to separate texts with the same
prefix, and a salt. A boundary can therefore split a large duplicate group across tasks. Runs at partition
boundaries are then compared again on their full content and merged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.columns import string_array_literal
from tidymill.llm.corpus import (
    replicate_rows,
    bounded_sample,
    doc_id,
    text_hash,
    text_or_empty,
)
from tidymill.operators.joins import lookup_join
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import get_shuffle_partition_count

Normalizer = Callable[[Column], Column]

_LEADING_BYTES = 24
_SAMPLES_PER_RANGE = 50
_ID_ORDERS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def fold_case_and_spacing(text: Column) -> Column:
    """Normalise text by lowercasing it and collapsing and trimming whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None, keep: str = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_hash`` for each row of ``docs``.

    Texts are duplicates if they are byte-identical after ``normalize``. Each group keeps the row with the
    ``"smallest"`` or ``"largest"`` id. Null and empty texts form one group. Null ids sort last.
    Repeated rows are counted individually, and exactly one row per group is kept even if ids tie.
    Texts are compared in full regardless of length. Empty input returns no rows.
    """
    if keep not in _ID_ORDERS:
        raise ValueError(f"keep must be one of {tuple(_ID_ORDERS)}, not {keep!r}")
    content = (normalize(text_or_empty()) if normalize else text_or_empty()).alias(
        "content"
    )
    content_df = docs.select(doc_id(), text_hash(), content)
    return _merge_boundary_runs(
        materialize(
            _deduplicate_runs(_partition_by_range(content_df), _ID_ORDERS[keep])
        ),
        _ID_ORDERS[keep],
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None, keep: str = "smallest"
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns."""
    return replicate_rows(
        docs, find_exact_duplicates(docs, normalize, keep), F.max("kept")
    )


def _text_key(content: Column) -> Column:
    """Build a fixed-width key that sorts by the content's leading bytes. Equal contents have equal keys."""
    hex_prefix = F.rpad(
        F.hex(F.substring(content.cast("binary"), 1, _LEADING_BYTES)),
        2 * _LEADING_BYTES,
        "0",
    )
    return F.concat(hex_prefix, F.lpad(F.hex(F.xxhash64(content)), 16, "0"))


def _partition_by_range(df: DataFrame) -> DataFrame:
    """The rows partitioned by ``range``, with their ``text_key`` and whether a splitter has it too (``at_border``)."""
    n_ranges = get_shuffle_partition_count(df.sparkSession)
    # Salting with the partition id spreads even identical rows and, unlike a random salt, is stable on retry.
    salted_key = F.concat(
        "text_key", F.hex(F.xxhash64("doc_id", F.spark_partition_id()))
    )
    keyed = df.withColumn("text_key", _text_key(F.col("content"))).withColumn(
        "key", salted_key
    )
    sample_df = bounded_sample(
        keyed.select("key"), "key", _SAMPLES_PER_RANGE * n_ranges
    )
    sample = sorted(row.key for row in sample_df.collect())
    boundaries = string_array_literal(
        sample[len(sample) * i // n_ranges] for i in range(1, n_ranges) if sample
    )

    def binary_search_step(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, offset + step - 1) <= F.col("key"), offset + step
        ).otherwise(offset)

    steps = F.lit([1 << bit for bit in reversed(range(n_ranges.bit_length()))])
    at_lower, at_upper = (
        F.get(boundaries, F.col("range") + offset).startswith(F.col("text_key"))
        for offset in (-1, 0)
    )
    with_range = keyed.withColumn(
        "range", F.aggregate(steps, F.lit(0), binary_search_step)
    ).withColumn("at_border", at_lower | at_upper)
    return with_range.drop("key").repartitionById(n_ranges, "range")


def _deduplicate_runs(
    partitioned: DataFrame, id_order: Callable[[str], Column]
) -> DataFrame:
    """Mark the row to keep in each run of equal texts.

    Runs at a range boundary get a ``border_run`` id, and their kept row retains its content for merging.
    """
    ordered_window = Window.partitionBy("range", "text_key").orderBy(
        "content", id_order("doc_id")
    )
    run_window = Window.partitionBy("range", "text_key", "run_no")
    return (
        partitioned.withColumn(
            "kept", ~F.lag("content").over(ordered_window).eqNullSafe(F.col("content"))
        )
        .withColumn(
            "run_no",
            F.count_if("kept").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "content", F.when(F.col("at_border") & F.col("kept"), F.col("content"))
        )
        .select(
            "doc_id",
            F.max(F.when(F.col("kept"), F.col("doc_id")))
            .over(run_window)
            .alias("keep_id"),
            F.count("*").over(run_window).alias("group_size"),
            "kept",
            "text_hash",
            F.when(F.col("at_border"), F.struct("range", "text_key", "run_no")).alias(
                "border_run"
            ),
            "content",
        )
    )


def _merge_boundary_runs(
    runs: DataFrame, id_order: Callable[[str], Column]
) -> DataFrame:
    """Merge results for runs of the same text across range boundaries. A text has at most one run per range."""
    content_window = Window.partitionBy("content")
    ordered_window = content_window.orderBy(id_order("keep_id"), "border_run")
    global_result = F.struct(
        F.first("keep_id").over(ordered_window).alias("keep_id"),
        F.sum("group_size").over(content_window).alias("group_size"),
        (F.row_number().over(ordered_window) == 1).alias("is_best"),
    )
    merged = runs.filter(F.col("content").isNotNull()).select(
        "border_run", global_result.alias("whole")
    )
    local_result = F.struct("keep_id", "group_size", F.lit(True).alias("is_best"))
    joined = lookup_join(runs.drop("content"), merged, ["border_run"], "left")
    joined = joined.withColumn("whole", F.coalesce("whole", local_result))
    is_kept = (F.col("kept") & F.col("whole.is_best")).alias("kept")
    return joined.select(
        "doc_id", "whole.keep_id", "whole.group_size", is_kept, "text_hash"
    )
