"""Near-duplicate detection using an exact, trie-based Jaccard similarity join on word shingles.

1. Collapse identical texts into one node and prune texts that provably have no match (``shingles``).
2. Sort the remaining sets by global shingle frequency, rarest first. Any two similar sets then share a
   shingle in their *prefixes*.
3. Assign sets to bounded-size blocks by their prefix shingle with the longest posting list, and self-join
   each block using a prefix tree (``set_trie``). This connects almost all near duplicates.
4. Find any remaining edges in a second pass over batches of sets that share a prefix shingle, pass the
   length filter, and are not already in the same group or block.

The cost of a large near-duplicate group is linear in its size, and document pairs are never enumerated.
Shingles are compared by 64-bit hash, and full texts by SHA-256.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.llm.corpus import replicate_rows, doc_id, text_hash, text_or_empty
from tidymill.llm.set_trie import merge_similar
from tidymill.llm.shingles import find_singletons, short_text_hash, with_shingles
from tidymill.operators.components import LINKS_PER_TASK, connected_components
from tidymill.operators.joins import lookup_join
from tidymill.plans.scratch import materialize, stored_step
from tidymill.plans.shaping import get_shuffle_partition_count

BLOCK_SHINGLES = 400_000

# Minimum weight of a set when sizing blocks, which also bounds the number of sets per block.
_LEAST_WEIGHT = 200
# One in this many sets is replicated to a second block with the same blocking key, to connect the blocks.
_VISITOR_RATE = 8
# Groups of at least this size get dedicated batches, which need not be compared with each other.
_LARGE_GROUP = 32


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``group_size``, ``leads`` and ``text_hash`` per input row.

    Each text is represented by its distinct shingles of ``shingle_words`` words, with A-Z lowercased; shorter
    texts form one shingle. Two texts are connected if their Jaccard similarity is at least ``min_percent``
    percent. ``component_id`` is the smallest id in the connected component, and ``group_size`` is its row count.
    ``leads`` flags the rows with that id; if several texts share the id, only one text is flagged.

    Texts are compared in full regardless of length. Null, empty and blank texts match nothing. Repeated rows
    are counted individually. Null ids sort last. Empty input returns no rows.
    """
    if shingle_words < 1 or not 1 <= min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive and min_percent between 1 and 100"
        )
    text = F.col("text")
    texts = docs.select(doc_id(), text_or_empty())
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    doc_hashes = materialize(
        texts.select(
            "doc_id",
            text_hash(),
            short_text_hash(text),
            digest,
            F.octet_length(text).alias("n"),
        )
    )

    total_bytes = doc_hashes.agg(F.sum("n")).first()[0] or 0
    tags = doc_hashes.groupBy("tag").agg(
        (F.min("digest") == F.max("digest")).alias("is_sure")
    )
    with_singletons = tags.join(
        find_singletons(texts, total_bytes, shingle_words, min_percent).hint("merge"),
        "tag",
        "left",
    )
    singleton_sizes = materialize(
        with_singletons.select(
            "tag", F.when(F.col("is_sure"), F.col("n_shingles")).alias("loner_size")
        )
    )

    candidate_tags = singleton_sizes.filter(F.col("loner_size").isNull()).select("tag")
    tagged = texts.select(text, short_text_hash(text))
    candidate_texts = lookup_join(
        tagged, candidate_tags, ["tag"], "left_semi", stored=True
    ).distinct()
    groups = _group_shingle_sets(
        with_shingles(candidate_texts, text, shingle_words, digest), min_percent
    )

    with_groups = doc_hashes.join(groups.hint("merge"), "digest", "left")
    return _assign_component_ids(with_groups.join(singleton_sizes.hint("merge"), "tag"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id per :func:`find_near_duplicate_groups` group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, min_percent)
    return replicate_rows(docs, groups, F.max("leads"))


def _assign_component_ids(members: DataFrame) -> DataFrame:
    """Label each group with its smallest id. Rows without a ``group`` match only non-blank exact duplicates."""
    n_shingles = F.coalesce("size", "loner_size").cast("long")
    ungrouped_digest = F.when(F.col("group").isNull(), F.col("digest")).alias("digest")
    key = F.struct(
        "group",
        ungrouped_digest,
        F.when(n_shingles == 0, F.col("doc_id")).alias("blank"),
    ).alias("key")
    keyed = materialize(
        members.select("doc_id", "text_hash", n_shingles.alias("n_shingles"), key)
    )

    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    groups = (
        keyed.groupBy("key")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    representative = F.coalesce("first", sort_key)
    return lookup_join(keyed, groups, ["key"], "left").select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        F.coalesce("rows", F.lit(1)).alias("group_size"),
        (representative == sort_key).alias("leads"),
        "text_hash",
    )


@stored_step
def _group_shingle_sets(shingled: DataFrame, min_percent: int) -> DataFrame:
    """Return the set ``size`` for each ``digest``, and its ``group`` if it has candidate matches."""
    nodes = materialize(
        shingled.withColumns(
            {"node": F.monotonically_increasing_id(), "size": F.size("shingles")}
        )
    )
    groups = _cluster_similar_sets(
        _sort_shingles_by_frequency(nodes, min_percent), min_percent
    )
    return nodes.join(groups, "node", "left").select("digest", "size", "group")


@stored_step
def _sort_shingles_by_frequency(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Build each node's ``path`` of shared shingles, rarest first. Drop nodes with too few to meet the threshold."""
    postings = nodes.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ].alias("path")
    with_counts = _skewed_join(postings, shared_shingles, "shingle").repartition(
        get_shuffle_partition_count(nodes.sparkSession), "node"
    )
    paths = (
        with_counts.groupBy("node")
        .agg(sorted_shingles)
        .join(nodes.select("node", F.col("size").cast("long")), "node")
    )
    return materialize(
        paths.filter(100 * F.size("path").cast("long") >= min_percent * F.col("size"))
    )


def _cluster_similar_sets(sets: DataFrame, min_percent: int) -> DataFrame:
    """Cluster sets by Jaccard similarity and return the ``group`` of each ``node``."""
    prefix_index = _build_prefix_index(sets, min_percent)
    shingle_stats = prefix_index.groupBy("shingle").agg(
        F.count("*").alias("crowd"), F.min("node").alias("home")
    )
    shared_postings = materialize(
        _skewed_join(prefix_index, shingle_stats.filter(F.col("crowd") > 1), "shingle")
    )
    blocking_keys = shared_postings.groupBy("node", "size").agg(
        F.max(F.struct("crowd", "home"))["home"].alias("home")
    )
    blocks = _assign_batches(materialize(blocking_keys), "home", "block")

    is_replicated = (
        F.pmod(F.xxhash64("node", F.lit("visits")), F.lit(_VISITOR_RATE)) == 0
    )
    replica_block = F.when(is_replicated, _batch_id("home", "visited")).otherwise(
        F.col("block")
    )
    tasks = F.explode(F.array_distinct(F.array("block", replica_block))).alias("task")
    initial_groups = blocks.withColumn("group", F.col("node"))
    clustered = _merged(
        initial_groups, initial_groups.select("node", "group", tasks), sets, min_percent
    )

    large_groups = (
        clustered.groupBy("group").count().filter(F.col("count") >= _LARGE_GROUP)
    )
    batch_key = (
        F.when(F.col("count").isNull(), F.col("home"))
        .otherwise(-1 - F.col("group"))
        .alias("kin")
    )
    keyed = lookup_join(clustered, large_groups, ["group"], "left").select(
        "node", "size", "group", "block", batch_key
    )
    batches = _assign_batches(keyed, "kin", "batch").select(
        "node", "group", "block", "batch"
    )
    pairs = _find_candidate_batch_pairs(shared_postings.join(batches, "node"))
    task_batches = pairs.select(
        F.xxhash64("pair").alias("task"),
        F.explode(F.array_distinct("pair")).alias("batch"),
    )
    assignments = lookup_join(batches, task_batches, ["batch"]).select(
        "node", "group", "task"
    )
    return _merged(batches, assignments, sets, min_percent).select("node", "group")


def _build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Index each prefix shingle with its ``reach``: the maximum size of a match whose first shared shingle it is."""
    size, length = F.col("size"), F.size("path")
    prefix = F.slice(
        "path", 1, (length - F.ceil(size * min_percent / 100) + 1).cast("int")
    )
    postings = sets.select(
        "node",
        "size",
        length.alias("length"),
        F.posexplode(prefix).alias("before", "shingle"),
    )
    max_overlap = (F.col("length") - F.col("before")).cast("long")
    max_match_size = F.floor(max_overlap * (100 + min_percent) / min_percent) - size
    return postings.select("shingle", "node", "size", max_match_size.alias("reach"))


def _assign_batches(nodes: DataFrame, key_col: str, name: str) -> DataFrame:
    """Hash the nodes of each ``key_col`` value into batches of at most roughly ``BLOCK_SHINGLES`` shingles."""
    n_batches = F.ceil(
        F.sum(F.greatest("size", F.lit(_LEAST_WEIGHT))) / BLOCK_SHINGLES
    ).alias("pieces")
    oversized_keys = nodes.groupBy(key_col).agg(n_batches).filter(F.col("pieces") > 1)
    return materialize(
        lookup_join(nodes, oversized_keys, [key_col], "left").withColumn(
            name, _batch_id(key_col, name)
        )
    )


def _batch_id(key_col: str, seed: str) -> Column:
    return F.xxhash64(
        key_col, F.pmod(F.xxhash64("node", F.lit(seed)), F.coalesce("pieces", F.lit(1)))
    )


def _find_candidate_batch_pairs(postings: DataFrame) -> DataFrame:
    """Return each batch ``pair``, including self-pairs, that may contain similar sets from different groups."""

    def single_value_or_null(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)

    def may_differ(name: str) -> Column:
        return F.coalesce(F.col("a")[name] != F.col("b")[name], F.lit(True))

    aggs = [
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        single_value_or_null("group"),
        single_value_or_null("block"),
    ]
    batch_stats = postings.groupBy("shingle", "batch").agg(
        *aggs, F.count("*").alias("sets")
    )
    # Every candidate pair has a side outside the shingle's dominant group, so skip that group's self-join.
    weight = F.when(F.col("group").isNotNull(), F.struct("sets", "group"))
    is_dominant = (
        F.col("group") == F.max(weight).over(Window.partitionBy("shingle"))["group"]
    ).eqNullSafe(True)
    side = F.struct("batch", "size", "reach", "group", "block").alias("side")
    batch_stats = materialize(
        batch_stats.select("shingle", side, is_dominant.alias("is_main"))
    )

    non_dominant = batch_stats.filter(~F.col("is_main")).select(
        "shingle", F.col("side").alias("a")
    )
    length_filter = (F.col("a.size") <= F.col("b.reach")) & (
        F.col("b.size") <= F.col("a.reach")
    )
    candidates = non_dominant.join(
        batch_stats.select("shingle", F.col("side").alias("b")).hint("merge"), "shingle"
    )
    pair = F.sort_array(F.array("a.batch", "b.batch")).alias("pair")
    return (
        candidates.filter(length_filter & may_differ("group") & may_differ("block"))
        .select(pair)
        .distinct()
    )


def _merged(
    nodes: DataFrame, assignments: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Run the similarity join within each ``task`` and return the nodes with their updated ``group``."""

    def find_edges(block: pa.Table) -> pa.Table:
        paths = [path.values.to_numpy() for path in block["path"]]
        old_groups = block["group"].to_numpy()
        new_groups = merge_similar(
            paths, block["size"].to_numpy(), old_groups, min_percent
        )
        changed_groups, first_indices = np.unique(
            old_groups[old_groups != new_groups], return_index=True
        )
        return pa.table(
            {
                "a": changed_groups,
                "b": new_groups[old_groups != new_groups][first_indices],
            }
        )

    blocks = lookup_join(sets, assignments, ["node"]).repartition(
        get_shuffle_partition_count(sets.sparkSession), "task"
    )
    edges = materialize(
        blocks.groupBy("task").applyInArrow(find_edges, "a long, b long")
    )
    n_edges = edges.count()
    if not n_edges:
        return nodes
    coalesced_edges = edges.selectExpr("string(a)", "string(b)").coalesce(
        math.ceil(n_edges / LINKS_PER_TASK)
    )
    roots = connected_components(coalesced_edges)
    group_roots = roots.select(
        F.col("node").cast("long").alias("group"), F.col("root").cast("long")
    )
    joined = lookup_join(nodes, group_roots, ["group"], "left")
    return materialize(
        joined.withColumn("group", F.coalesce("root", "group")).drop("root")
    )


def _skewed_join(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to their per-key totals. Materializing the totals lets adaptive execution split skewed keys."""
    return df.join(materialize(totals).hint("merge"), key, how)
