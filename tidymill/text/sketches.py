"""Estimates about the vocabulary from summaries of fixed size, without a count for every word."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymill.text.counting import explode_words

# A frequent-items summary that tracks m items overcounts by at most this many times n / m.
_OVERCOUNT_FACTOR = 2.625

# The summaries of all tasks are merged in this many groups first, so that no task merges them all.
_MERGE_GROUPS = 512

# 2**14 registers: at most 8 kB per summary, and a standard error of 0.8%.
_LOG_REGISTERS = 14


def estimate_frequent_words(
    lines: DataFrame, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Every word with at least ``share`` of all ``n_total`` occurrences, and none below ``share - error``.

    ``n_uses`` is never too low, and too high by at most ``error * n_total``.
    """
    tracked = math.ceil(_OVERCOUNT_FACTOR / error)
    reported = math.ceil(1 / (share - error))
    summaries = (
        explode_words(
            lines, (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("summary"),
        )
    )
    leaders = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {tracked}), {reported})"
    )
    # The constant key is needed: without one, a task that holds no summary fails to serialize its empty merge.
    return (
        summaries.groupBy(F.lit("all"))
        .agg(F.sum("n").alias("n_total"), leaders.alias("leaders"))
        .select(F.inline_outer("leaders").alias("word", "n_uses"), "n_total")
        .filter(F.col("n_uses") / F.col("n_total") >= share)
    )


def estimate_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Per day, the estimated number of distinct words on that day and on all days up to it."""
    days = (
        explode_words(lines, F.col("written_at").cast("date").alias("written_day"))
        .groupBy("written_day")
        .agg(
            F.count("*").alias("n_uses"),
            F.hll_sketch_agg("word", _LOG_REGISTERS).alias("summary"),
        )
    )
    # This window sees one summary per calendar day, whatever the amount of text.
    so_far = F.hll_union_agg("summary").over(Window.orderBy("written_day"))
    return days.select(
        "written_day",
        "n_uses",
        F.hll_sketch_estimate("summary").alias("day_words"),
        F.hll_sketch_estimate(so_far).alias("words_so_far"),
    )
