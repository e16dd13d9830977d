"""Exact set-similarity self-join: find all pairs of owners whose sets meet a similarity threshold.

Identical sets are deduplicated before comparison. Two distinct sets become a candidate pair only if
they pass both of these filters, neither of which produces false negatives:

* Prefix filter: with elements sorted by ascending frequency, the sets' prefixes must overlap (Xiao,
  Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). Very frequent
  elements sort last, so they generate no candidates.
* Partition filter: with elements hashed into more partitions than the allowed number of differences,
  at least one partition must be identical (Deng, Li, Wen and Feng, "An efficient partition based method
  for exact set similarity joins", 2015). This prunes pairs of sets that contain only frequent elements.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.operators.joins import lookup_join, salted_join
from tidymill.operators.ordering import running_totals
from tidymill.plans.scratch import materialize

# Larger sets are never collected into a single row; they are filtered and compared with joins instead.
MAX_ARRAY_SIZE = 5_000

# The signature count is prefix length times partition count, so larger sets use only the prefix filter.
_MAX_PARTS = 8


def similar_sets(
    members_df: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return the owner pairs whose Jaccard similarity is at least ``threshold``.

    ``members_df`` has two non-null columns, owner and element; duplicates are ignored. Owners with fewer
    than ``min_size`` elements are excluded. The result has ``owner_a`` < ``owner_b``, ``n_shared``
    and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    members_df = materialize(members_df.toDF("owner", "element").distinct())
    sizes_df = members_df.groupBy("owner").agg(F.count("*").alias("size"))
    oversized_df = sizes_df.filter(F.col("size") > MAX_ARRAY_SIZE)
    if oversized_df.isEmpty():
        pairs_df = _find_regular_set_pairs(members_df, threshold, min_size)
    else:
        min_candidate_size = max(min_size, int(MAX_ARRAY_SIZE * threshold))
        large_df = lookup_join(
            members_df, sizes_df.filter(F.col("size") >= min_candidate_size), ["owner"]
        )
        regular_df = lookup_join(members_df, oversized_df, ["owner"], "left_anti")
        pairs_df = _find_regular_set_pairs(regular_df, threshold, min_size).unionByName(
            _find_oversized_set_pairs(large_df, threshold)
        )
    return pairs_df.select(
        F.least("owner_a", "owner_b").alias("owner_a"),
        F.greatest("owner_a", "owner_b").alias("owner_b"),
        "n_shared",
        (F.col("n_shared") / F.col("n_union")).alias("similarity"),
    )


def _scale_size(size: Column, ratio: Fraction) -> Column:
    """Return ``size * ratio``, dividing last so that integer results are exact."""
    return size * ratio.numerator / ratio.denominator


def _filter_by_similarity(
    overlaps_df: DataFrame, threshold: Fraction, *keep_cols: str
) -> DataFrame:
    intersection_size = F.col("n_shared").cast("long")
    union_size = F.col("size_a") + F.col("size_b") - intersection_size
    similar_df = overlaps_df.filter(
        intersection_size >= _scale_size(union_size, threshold)
    )
    return similar_df.select(
        *keep_cols, intersection_size.alias("n_shared"), union_size.alias("n_union")
    )


def _passes_size_filter(threshold: Fraction, id_col: str) -> Column:
    """Check that side a is the smaller set (ties broken by ``id_col``) but large enough to be similar to side b."""
    a, b = (
        F.struct(
            F.col(f"size_{side}").alias("size"), F.col(f"{id_col}_{side}").alias("name")
        )
        for side in "ab"
    )
    return (a < b) & (F.col("size_a") >= _scale_size(F.col("size_b"), threshold))


def _add_side_suffix(df: DataFrame, side: str, *cols: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{side}" for name in cols})


def _with_frequency(members_df: DataFrame) -> DataFrame:
    return lookup_join(
        members_df,
        members_df.groupBy("element").agg(F.count("*").alias("frequency")),
        ["element"],
    )


def _prefix_length(threshold: Fraction, side: str) -> Column:
    """Return the prefix length for the prefix filter. The smaller set, side a, needs a higher overlap ratio."""
    min_overlap_ratio = 2 * threshold / (1 + threshold) if side == "a" else threshold
    return (
        F.col("size") - F.ceil(_scale_size(F.col("size"), min_overlap_ratio)) + 1
    ).cast("int")


def _find_oversized_set_pairs(large_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs whose larger set is oversized, applying the prefix filter to one row per element."""
    ranked_df = running_totals(
        _with_frequency(large_df),
        ["owner"],
        ["frequency", "element"],
        {"position": F.lit(1)},
    )
    ranked_df = materialize(ranked_df)

    def select_prefixes(members_df: DataFrame, side: str) -> DataFrame:
        prefix_df = members_df.filter(
            F.col("position") <= _prefix_length(threshold, side)
        )
        return _add_side_suffix(
            prefix_df.select("owner", "size", "element"), side, "owner", "size"
        )

    oversized_df = ranked_df.filter(F.col("size") > MAX_ARRAY_SIZE)
    matches_df = salted_join(
        select_prefixes(ranked_df, "a"), select_prefixes(oversized_df, "b"), ["element"]
    )
    candidates_df = materialize(
        matches_df.filter(_passes_size_filter(threshold, "owner"))
        .drop("element")
        .distinct()
    )
    members_a_df, members_b_df = (
        _add_side_suffix(ranked_df.select("owner", "element"), side, "owner")
        for side in "ab"
    )
    overlaps_df = (
        salted_join(candidates_df, members_a_df, ["owner_a"])
        .join(members_b_df, ["owner_b", "element"], "left_semi")
        .groupBy(*candidates_df.columns)
        .agg(F.count("*").alias("n_shared"))
    )
    return _filter_by_similarity(overlaps_df, threshold, "owner_a", "owner_b")


def _find_regular_set_pairs(
    members_df: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find similar regular-sized sets: deduplicate, generate and verify candidates, then join back to the owners."""
    owners_df = materialize(
        _with_frequency(members_df)
        .groupBy("owner")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "element")))[
                "element"
            ].alias("elements")
        )
        .withColumns(
            {
                "size": F.size("elements"),
                "set": F.unhex(F.sha2(F.to_json("elements"), 256)),
            }
        )
        .filter(F.col("size") >= min_size)
    )
    sets_df = owners_df.select("set", "size", "elements").distinct()

    overlaps_df = candidate_pairs(sets_df, threshold)
    for side in "ab":
        overlaps_df = salted_join(
            materialize(overlaps_df),
            _add_side_suffix(sets_df, side, *sets_df.columns),
            [f"set_{side}"],
        )
    overlaps_df = overlaps_df.withColumn(
        "n_shared", F.size(F.array_intersect("elements_a", "elements_b"))
    )
    pairs_df = _filter_by_similarity(overlaps_df, threshold, "set_a", "set_b").union(
        owners_df.groupBy("set", "size")
        .count()
        .filter(F.col("count") > 1)
        .select("set", "set", "size", "size")
    )
    for side in "ab":
        set_owners_df = _add_side_suffix(
            owners_df.select("set", "owner"), side, "set", "owner"
        )
        pairs_df = salted_join(materialize(pairs_df), set_owners_df, [f"set_{side}"])
    is_canonical_pair = (F.col("set_a") != F.col("set_b")) | (
        F.col("owner_a") < F.col("owner_b")
    )
    return pairs_df.filter(is_canonical_pair).drop("set_a", "set_b")


def candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``set_a``, ``set_b``) pairs that pass both the prefix and partition filters.

    ``sets_df`` has ``set``, ``size`` and sorted ``elements`` columns.
    """
    size = F.col("size")

    def get_part_count(smaller_size: Column) -> Column:
        """Return the maximum allowed set difference plus one. A count above ``_MAX_PARTS`` disables partitioning."""
        num_parts = (
            F.floor(_scale_size(smaller_size, (1 - threshold) / threshold)) + 1
        ).cast("int")
        return F.least(num_parts, F.lit(_MAX_PARTS + 1))

    def build_signatures(side: str, part_counts: Column) -> DataFrame:
        num_parts, part_id = F.col("parts"), F.col("part")
        part_elements = F.filter(
            "elements",
            lambda element: F.pmod(F.xxhash64(element), num_parts) == part_id,
        )
        prefix = F.slice("elements", 1, _prefix_length(threshold, side))
        signatures_df = (
            sets_df.withColumn("parts", F.explode(part_counts))
            .withColumn(
                "part",
                F.explode_outer(
                    F.when(num_parts <= _MAX_PARTS, F.sequence(F.lit(0), num_parts - 1))
                ),
            )
            .withColumn("content", F.xxhash64(num_parts, part_id, part_elements))
            .select("set", "size", "content", F.explode(prefix).alias("element"))
            .select("set", "size", F.xxhash64("content", "element").alias("signature"))
        )
        return _add_side_suffix(signatures_df, side, "set", "size")

    min_candidate_size = F.ceil(_scale_size(size, threshold))
    signatures_a_df = build_signatures("a", F.array(get_part_count(size)))
    signatures_b_df = build_signatures(
        "b", F.sequence(get_part_count(min_candidate_size), get_part_count(size))
    )
    return (
        salted_join(signatures_a_df, signatures_b_df, ["signature"])
        .filter(_passes_size_filter(threshold, "set"))
        .select("set_a", "set_b")
        .distinct()
    )
