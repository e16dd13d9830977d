"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's full output, and the data directory. All stages but
the last preserve their input columns, regardless of name. Null text is treated as empty, rows may be
duplicated or have a null id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.llm import byte_bpe, exact_dedup, jaccard_join, mixing, queries, toxicity
from tidymill.plans.scratch import release, stored_step


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in `sf_dir`. Empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs, keep="smallest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest-id row per near-duplicate group (5-word shingles, Jaccard >= 0.8). Blank texts are kept."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the source weights. Upsampled rows keep their original id."""
    return mixing.apply_mix(docs, queries.build_mix_plan(spark, docs, sf_dir))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and a hash of the decoded text for every row, including duplicates. Empty text has no tokens."""
    encoded = byte_bpe.encode(
        docs, byte_bpe.Vocabulary.read(queries.BPE_RANKS_FILE), round_trip=True
    )
    return encoded.select(
        "doc_id",
        "token_ids",
        "n_tokens",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


@stored_step
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = stored_step(stage)(spark, docs, sf_dir)
        release(stage_input)
    return docs
