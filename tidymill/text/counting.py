"""Exact token and word counts. Map-side partial aggregation keeps the shuffle small, even for frequent words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName
from tidymill.functions.text import tokens, words
from tidymill.operators.joins import lookup_join
from tidymill.operators.ranking import first_k_per_group
from tidymill.plans.scratch import materialize
from tidymill.sources.files import read_lines


def tokenize(lines: DataFrame) -> DataFrame:
    """Return one row per token, with its ``line_id`` and 1-based ``token_no``."""
    exploded = lines.select(
        "line_id", F.posexplode(tokens("line_text")).alias("token_no", "word")
    )
    return exploded.withColumn("token_no", F.col("token_no") + 1)


def explode_words(lines: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Explode lines into one row per non-empty ``word``. ``keep_cols`` are evaluated once per line."""
    return (
        lines.select(*keep_cols, "line_text")
        .withColumn("word", F.explode(words("line_text")))
        .drop("line_text")
    )


def count_tokens(lines: DataFrame) -> DataFrame:
    """Count occurrences of each token, including the empty token. Case and punctuation are preserved."""
    return (
        lines.select(F.explode(tokens("line_text")).alias("word"))
        .groupBy("word")
        .count()
    )


def count_tokens_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Run :func:`count_tokens` on a text file or a directory of text files."""
    return count_tokens(read_lines(spark, path))


def count_document_words(documents: DataFrame) -> DataFrame:
    """Compute the occurrence count and document frequency of each word per language.

    Each document's words are deduplicated within the row and appended to its word array, so both
    counts come from one aggregation and document ids are never shuffled.
    """
    single_line_text = F.replace(
        F.replace("text", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    tokenized = documents.select("lang", words(single_line_text).alias("words"))
    exploded_words = F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
        "position", "word"
    )
    is_occurrence = F.col("position") < F.col("n_words")
    return (
        tokenized.withColumn("n_words", F.size("words"))
        .select("lang", "n_words", exploded_words)
        .groupBy("lang", "word")
        .agg(
            F.count_if(is_occurrence).alias("n_uses"),
            F.count_if(~is_occurrence).alias("n_documents"),
        )
    )


def count_word_pairs(lines: DataFrame) -> DataFrame:
    """Count bigrams within lines and compute each one's share of all bigrams with the same first word."""
    tokenized = lines.select(words("line_text").alias("words"))
    n_pairs = F.greatest(F.size("words") - 1, F.lit(0))
    bigrams = F.arrays_zip(F.slice("words", 1, n_pairs), F.slice("words", 2, n_pairs))
    pairs = tokenized.select(F.inline(bigrams).alias("first_word", "second_word"))
    counts = materialize(
        pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("n_uses"))
    )
    # Aggregate and join to avoid skew: a window over first_word would send a frequent word's bigrams to one task.
    totals = counts.groupBy("first_word").agg(F.sum("n_uses").alias("n_followers"))
    share = F.col("n_uses") / F.col("n_followers")
    return lookup_join(counts, totals, ["first_word"]).select(
        *counts.columns, share.alias("follow_share")
    )


def extract_keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` words per file by TF-IDF ``score``. Ties at nine decimal places are broken by word."""
    tf = materialize(
        explode_words(lines, "file_id")
        .groupBy("file_id", "word")
        .agg(F.count("*").alias("n_uses"))
    )
    doc_freq = tf.groupBy("word").agg(F.count("*").alias("n_files"))
    total_files = lines.agg(F.count_distinct("file_id")).scalar()
    score = F.col("n_uses") * F.ln(total_files / F.col("n_files"))
    scored = lookup_join(tf, doc_freq, ["word"]).select(
        *tf.columns, "n_files", score.alias("score")
    )
    return first_k_per_group(
        scored, ["file_id"], [F.round("score", 9).desc(), "word"], k
    )
