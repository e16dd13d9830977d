"""Queries that run the corpus operators on the tables in a data directory, using the standard recipe's settings.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text). Where an
operator's output is large, its query returns digests that can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.llm import (
    byte_bpe,
    chat_format,
    exact_dedup,
    hamming_search,
    jaccard_join,
    license_scan,
    mixing,
    secret_scan,
    toxicity,
    url_filter,
)
from tidymill.llm.corpus import doc_id, text_hash, text_or_empty
from tidymill.llm.url_filter import ALLOW, BLOCK, ListedRule
from tidymill.sources.datasets import table_path

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_WEIGHTS = {0: 0.25, 1: 2.0}
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the toxicity model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it would be rejected."""
    scores = toxicity.score_documents(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = F.col("rejected").cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "n_toxic_windows",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license families and the paragraphs that mention them."""
    docs = read_table(spark, data_dir, "documents")
    return license_scan.scan_licenses(docs, license_scan.train(docs))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors, by sign-bit Hamming distance, of each vector whose id is divisible by 100."""
    code = hamming_search.binarize_vector(F.col("embedding")).alias("code")
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), code
    )
    return hamming_search.find_nearest_codes(
        codes.filter(F.col("id") % 100 == 0), codes
    ).withColumnRenamed("id", "vec_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    docs = read_table(spark, data_dir, "documents")
    join_key = F.struct("doc_id", "text_hash").alias("document")
    digests = docs.select(
        doc_id(), text_hash(), F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    duplicates = exact_dedup.find_exact_duplicates(docs, keep="largest").select(
        "*", join_key
    )
    with_digests = duplicates.join(
        digests.select(join_key, "text_sha256").distinct().hint("merge"), "document"
    )
    return with_digests.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def build_mix_plan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Plan a mix the size of ``docs``, cycling source weights 5, 2, 1 and prioritizing high-quality documents."""
    weight = F.create_map(
        *(F.lit(value) for pair in QUALITY_WEIGHTS.items() for value in pair)
    )[F.col("quality")]
    quality = read_table(spark, data_dir, "labels").select(
        "doc_id", weight.alias("weight")
    )
    return mixing.plan_mix(
        docs, SOURCE_WEIGHTS, quality, budget_share=1.0, max_epochs=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the mix samples from each document."""
    plan = build_mix_plan(spark, read_table(spark, data_dir, "documents"), data_dir)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the base rules' matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking texts at 90% Jaccard similarity of three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    groups = jaccard_join.find_near_duplicate_groups(
        docs, shingle_words=3, min_percent=90
    )
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from the pages they label."""
    pages = read_table(spark, data_dir, "pages")
    mined_rules = url_filter.mine_rules(url_filter.apply_listed_rules(pages, URL_RULES))
    verdicts = url_filter.filter_urls(pages, URL_RULES, mined_rules).drop("url")
    return verdicts.withColumn("mined_rule", F.array_join("mined_rule", " "))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(BPE_RANKS_FILE, tokenizer_dir)
    encoded = byte_bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def compute_chat_digests(
    turns: DataFrame,
    template: chat_format.ChatTemplate = chat_format.ChatTemplate(),
    **format_options,
) -> DataFrame:
    """Format conversations and compute digests of each one's parsed turns and the text in its loss spans.

    Hashing needs the whole input at once, so, unlike formatting, this aggregates each conversation into one row.
    Single-window conversations are hashed before the shuffle.
    """
    parsed_turns = template.read_turns(F.col("text"))
    windows = chat_format.format_chats(
        turns, template=template, **format_options
    ).withColumn("turns", parsed_turns)
    new_turns = F.slice("turns", F.col("n_repeated") + 1, F.size("turns"))
    lines = F.transform(
        new_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    targets = template.read_targets(F.col("text"), F.col("loss_spans"))
    texts = windows.withColumns(
        {"lines": F.array_join(lines, ""), "targets": F.array_join(targets, "")}
    )

    def hash_if_single_window(name: str) -> Column:
        return (
            F.when(F.col("is_whole"), F.sha2(name, 256))
            .otherwise(F.col(name))
            .alias(name)
        )

    def finalize_digest(name: str) -> Column:
        joined = F.array_join(F.col("parts")[name], "")
        return F.when(F.col("is_whole"), joined).otherwise(F.sha2(joined, 256))

    part = F.struct(
        "position", hash_if_single_window("lines"), hash_if_single_window("targets")
    )
    conversations = texts.groupBy("conv_id", "is_whole").agg(
        F.sum(F.size(new_turns)).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("targets")).alias("loss_chars"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    digests = conversations.withColumns(
        {
            "turns_sha256": finalize_digest("lines"),
            "loss_sha256": finalize_digest("targets"),
        }
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_windows",
    )
