"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. Each window of a
document is compressed with both, and its *gain* is the number of bytes saved by using the toxic one.

Abusive words make up only 1-2% of a text, far below the noise between dictionaries trained on raw text.
Two preprocessing steps strengthen the signal. Every word is replaced by a fixed-width hash, so matches
cover whole words and all words carry equal weight. Before training, each class's text is also filtered
to the words that discriminate it from the other class.

Gains below a calibrated threshold are ignored. A document is scored by its best run of consecutive
windows, so a toxic passage is detected regardless of how much ordinary text surrounds it.
"""

import math
import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.llm.corpus import bounded_sample, doc_id, text_or_empty
from tidymill.llm.shingles import with_shingles
from tidymill.operators.ranking import first_k_per_group
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import prevent_filter_pushdown

REJECTION_THRESHOLD = 0.7

_WORD_PATTERN = re.compile(r"\w+")
_CODE_BYTES = 16
_DICTIONARY_BYTES = 1 << 17
_MIN_TRAINING_WINDOWS = 16
_MAX_REPEATS = 32
_FOLDS = 5
# A word is discriminative if its G-test is significant at 0.001 and it is _MIN_LIFT times as likely in its class.
_MIN_G, _MIN_LIFT = 10.83, 12.0
# Longer texts accumulate chance matches, but the length discount is capped so it cannot mask a toxic run.
_LENGTH_DISCOUNT_WINDOWS = 64


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries and their calibration parameters. The default model rejects nothing."""

    ordinary_dictionary: bytes = b""
    toxic_dictionary: bytes = b""
    window_words: int = 16
    min_gain: int = 1
    cost_per_window: float = 0.0
    coefficients: tuple[float, ...] = (-10.0, 0.0, 0.0, 0.0)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_words: int = 1_000,
    window_words: int = 16,
) -> ToxicityModel:
    """Train a toxicity model from ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1).

    Samples at most ``max_examples`` labelled documents per class, without truncation, and trains each
    dictionary on at most ``max_words`` distinct words. Thresholds are calibrated on out-of-fold
    gains. Null labels, null ids and labels with no matching document are ignored, and a document
    with conflicting labels is treated as toxic. If either class is missing, the returned model
    rejects nothing.
    """
    valid_labels = materialize(
        labels.groupBy(doc_id())
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    toxic, ordinary = (
        bounded_sample(valid_labels.filter(condition), "doc_id", max_examples)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_docs = docs.select(doc_id(), text_or_empty()).join(
        F.broadcast(toxic.union(ordinary)), "doc_id"
    )
    examples = materialize(_drop_near_duplicates(sampled_docs))
    sample_counts, label_counts = (
        dict(df.groupBy("toxic").count().collect()) for df in (examples, valid_labels)
    )
    if len(sample_counts) < 2:
        return ToxicityModel(window_words=window_words)

    discriminative_words = _select_discriminative_words(examples, max_words)
    *fold_dictionaries, final_dictionaries = (
        [
            _train_dictionary(
                discriminative_words.get((holdout, label), {}), window_words
            )
            for label in (False, True)
        ]
        for holdout in range(_FOLDS + 1)
    )
    out_of_fold_gains = _window_gains(
        fold_dictionaries, window_words, F.col("fold"), F.col("text")
    )
    gains = materialize(examples.select("toxic", out_of_fold_gains.alias("gains")))
    model = ToxicityModel(
        *final_dictionaries, window_words, *_fit_window_thresholds(gains)
    )

    rows = np.array(
        _with_best_run(gains, model).select("toxic", *_features()).collect(), float
    )
    weights = np.where(
        rows[:, 0] == 1,
        label_counts[True] / sample_counts[True],
        label_counts[False] / sample_counts[False],
    )
    return replace(
        model,
        coefficients=_fit_logistic(rows[:, 1:], rows[:, 0], weights / weights.mean()),
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row, returning ``doc_id``, ``score``, ``rejected``, ``n_windows`` and ``n_toxic_windows``.

    Scores range from 0 to 1, with ``REJECTION_THRESHOLD`` corresponding to a 50% probability of toxicity.
    Every window is evaluated. Texts with no toxic window, including null and empty ones, all get the same
    low score. Ids do not affect scoring, so duplicate rows get equal scores. Empty input returns no rows.
    """
    toxic_windows = F.filter("gains", lambda gain: gain >= model.min_gain)
    return _with_score(docs, model, doc_id()).select(
        "doc_id",
        "score",
        (F.col("score") >= REJECTION_THRESHOLD).alias("rejected"),
        F.size("gains").alias("n_windows"),
        F.size(toxic_windows).alias("n_toxic_windows"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that :func:`score_documents` rejects, preserving all columns. Requires no shuffle."""
    return (
        _with_score(docs, model, F.struct("*").alias("row"))
        .filter(F.col("score") < REJECTION_THRESHOLD)
        .select("row.*")
    )


def _with_score(
    docs: DataFrame, model: ToxicityModel, passthrough_col: Column
) -> DataFrame:
    dictionaries = [(model.ordinary_dictionary, model.toxic_dictionary)]
    gains = _window_gains(dictionaries, model.window_words, F.lit(0), text_or_empty())
    log_odds = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, _features())
    )
    # Never reject a text on the class prior alone, however common toxic text was in training.
    log_odds = F.when(F.col("best_run") > 0, log_odds).otherwise(
        min(model.coefficients[0], -1.0)
    )
    score = 1 / (1 + F.exp(-log_odds) * (1 - REJECTION_THRESHOLD) / REJECTION_THRESHOLD)
    return _with_best_run(
        docs.select(passthrough_col, gains.alias("gains")), model
    ).withColumn("score", score)


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _encode_windows(words: Sequence[str], window_words: int) -> list[bytes]:
    codes = b"".join(map(xxhash.xxh3_128_digest, map(str.encode, words)))
    window_bytes = window_words * _CODE_BYTES
    return [
        codes[start : start + window_bytes]
        for start in range(0, len(codes), window_bytes)
    ]


def _window_gains(
    dictionary_pairs: Sequence[Sequence[bytes]],
    window_words: int,
    pair_index: Column,
    text: Column,
) -> Column:
    """Compute each window's compression gain using the (ordinary, toxic) dictionary pair at ``pair_index``."""

    def make_compressor(dictionary: bytes):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return zstandard.ZstdCompressor(
            level=3, dict_data=zstd_dict, write_dict_id=False
        ).compress

    @F.arrow_udf("array<int>")
    def window_gains(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        compressors = [
            [make_compressor(dictionary) for dictionary in pair]
            for pair in dictionary_pairs
        ]

        def compute_gains(index: int, text: str) -> list[int]:
            compress_ordinary, compress_toxic = compressors[index]
            windows = _encode_windows(_tokenize(text), window_words)
            return [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]

        for indices, texts in batches:
            yield pa.array(
                [
                    compute_gains(i.as_py(), text.as_py())
                    for i, text in zip(indices, texts)
                ],
                pa.list_(pa.int32()),
            )

    return window_gains(pair_index, text)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Approximately deduplicate the examples, returning ``toxic``, ``text`` and a cross-validation ``fold``.

    A cluster of duplicates would make all its words look discriminative. Near duplicates usually share
    their minimum and maximum shingle hashes, so these serve as deduplication keys.
    """
    shingled = with_shingles(examples, F.col("text"), 5, "*")
    keyed = shingled.withColumns(
        {"low": F.array_min("shingles"), "high": F.array_max("shingles")}
    ).drop("shingles")
    for dedup_key in ("low", "high"):
        keyed = first_k_per_group(keyed, [dedup_key, "toxic"], ["doc_id"], 1)
    return keyed.select(
        "toxic", "text", F.pmod(F.hash("low"), F.lit(_FOLDS)).alias("fold")
    )


def _select_discriminative_words(
    examples: DataFrame, max_words: int
) -> dict[tuple[int, bool], dict[str, int]]:
    """Return discriminative words and their document frequencies by holdout fold (``_FOLDS`` for none) and class."""

    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([set(_tokenize(text.as_py()))], pa.list_(pa.string()))
                for text in texts
            ]
        )

    occurrences = examples.select(
        "toxic", "fold", F.explode(distinct_words("text")).alias("word")
    )
    keys = [
        (holdout, label) for holdout in range(_FOLDS + 1) for label in (False, True)
    ]
    col_names = {
        (holdout, label): f"{'toxic' if label else 'ordinary'}_{holdout}"
        for holdout, label in keys
    }
    count_exprs = (
        F.count_if((F.col("fold") != n) & (F.col("toxic") == label)).alias(
            col_names[n, label]
        )
        for n, label in keys
    )
    counts = materialize(occurrences.groupBy("word").agg(*count_exprs))
    totals = dict(
        zip(
            keys,
            counts.agg(
                *(F.greatest(F.sum(col_names[key]), F.lit(1)) for key in keys)
            ).first(),
        )
    )

    def build_class_stats(holdout: int, label: bool) -> Column:
        class_share = totals[holdout, label] / (
            totals[holdout, label] + totals[holdout, not label]
        )
        literals = (
            F.lit(holdout).alias("left_out"),
            F.lit(label).alias("toxic"),
            F.lit(class_share).alias("share"),
        )
        return F.struct(
            *literals,
            F.col(col_names[holdout, label]).alias("own"),
            F.col(col_names[holdout, not label]).alias("other"),
        )

    class_count = F.col("own")
    other_count = F.col("other")
    class_share = F.col("share")
    g_stat = 2 * sum(
        F.when(
            observed > 0,
            observed * F.ln(observed / ((class_count + other_count) * expected_share)),
        ).otherwise(0)
        for observed, expected_share in (
            (class_count, class_share),
            (other_count, 1 - class_share),
        )
    )
    top_words = (
        counts.select(
            "word", F.inline(F.array(*(build_class_stats(*key) for key in keys)))
        )
        .filter(
            (class_count > 1)
            & (class_count / class_share >= _MIN_LIFT * other_count / (1 - class_share))
            & (g_stat >= _MIN_G)
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("left_out", "toxic").orderBy(g_stat.desc(), "word")
            ),
        )
        .filter(F.col("rank") <= max_words)
    )
    discriminative_words = {}
    for row in top_words.collect():
        discriminative_words.setdefault((row.left_out, row.toxic), {})[
            row.word
        ] = row.own
    return discriminative_words


def _train_dictionary(word_counts: Mapping[str, int], window_words: int) -> bytes:
    """Train a dictionary on a class's discriminative words, or return the raw windows if there are too few."""
    training_words = [
        word
        for word, count in sorted(word_counts.items())
        for _ in range(min(count, _MAX_REPEATS))
    ]
    random.Random(0).shuffle(training_words)
    windows = _encode_windows(training_words, window_words)
    if len(windows) < _MIN_TRAINING_WINDOWS:
        return b"".join(windows)
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, windows, k=8 * _CODE_BYTES, d=8, split_point=1.0
    ).as_bytes()


def _fit_window_thresholds(gains: DataFrame) -> tuple[int, float]:
    """Return the gain threshold that best separates the two classes' windows, and the per-window cost of a run.

    The cost is the logarithmic mean of the classes' gains per window, as in a likelihood ratio of two rates.
    """
    histogram = (
        gains.select("toxic", F.explode("gains").alias("gain"))
        .groupBy("toxic", "gain")
        .count()
    )
    toxic, gain, count = np.array(histogram.collect(), float).reshape(-1, 3).T

    def compute_class_rates(values: np.ndarray) -> list[float]:
        return [
            ((count * values)[toxic == label].sum() + 0.5)
            / (count[toxic == label].sum() + 1)
            for label in (0, 1)
        ]

    def score_separation(threshold: float) -> float:
        ordinary_rate, toxic_rate = compute_class_rates(gain >= threshold)
        return toxic_rate * math.log(toxic_rate / ordinary_rate) - (
            toxic_rate - ordinary_rate
        )

    min_gain = max(sorted({1.0, *gain[gain > 0]}), key=score_separation)
    ordinary_rate, toxic_rate = compute_class_rates(gain * (gain >= min_gain))
    return int(min_gain), float(
        (toxic_rate - ordinary_rate) / math.log(toxic_rate / ordinary_rate)
        if toxic_rate > ordinary_rate
        else toxic_rate
    )


def _with_best_run(gains: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``best_run``, the maximum subarray sum of thresholded gains net of per-window cost (Kadane's algorithm)."""

    def update_run(acc: Column, gain: Column) -> Column:
        thresholded_gain = F.when(gain >= model.min_gain, gain).otherwise(0)
        run = F.greatest(
            acc["run"] + thresholded_gain - model.cost_per_window, F.lit(0.0)
        )
        return F.struct(run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    initial_state = F.struct(F.lit(0.0).alias("run"), F.lit(0.0).alias("best"))
    return prevent_filter_pushdown(
        gains.withColumn(
            "best_run", F.aggregate("gains", initial_state, update_run)["best"]
        )
    )


def _features() -> list[Column]:
    has_run = (F.col("best_run") > 0).cast("double")
    log_length = F.log1p(F.least(F.size("gains"), F.lit(_LENGTH_DISCOUNT_WINDOWS)))
    return [F.lit(1.0), has_run, F.log1p("best_run"), has_run * log_length]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a weighted logistic regression by Newton's method. A small L2 penalty keeps it finite on separable data."""
    penalty = 0.1 * np.eye(features.shape[1])
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = (
            features.T @ (weights * (labels - probabilities)) - penalty @ coefficients
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + penalty
        coefficients += np.linalg.solve(hessian, gradient)
    return tuple(coefficients.round(8).tolist())
