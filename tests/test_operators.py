"""Tests for shared operators against brute-force references, mostly with a hot key in at least a third of the rows."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    find_connected_components,
    get_physical_plan,
    to_sorted_tuples,
)
from tidymill.operators import cleaning, ranking, reshape
from tidymill.operators.components import connected_components
from tidymill.operators.joins import lookup_join, measure_size_bytes, salted_join
from tidymill.operators.matrices import pairwise_moments, collect_dense_arrays
from tidymill.operators.ordering import full_ranking, running_totals
from tidymill.operators.quantiles import exact_quantiles
from tidymill.operators.similarity import candidate_pairs, similar_sets
from tidymill.plans.shaping import constant_frame


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["hot", "hot", "hot", None, f"k{i % 40}"]), rng.randint(-9, 9))
        for i in range(3000)
    ]
    return constant_frame(spark, rows, "id int, key string, amount int")


def max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_clean_headers_normalizes_names_and_rejects_empty_or_duplicate_names(spark):
    df = spark.range(1).select("id", "id")
    assert cleaning.clean_headers(df.toDF(" Units Sold (pcs)", "a.b")).columns == [
        "Units_Sold",
        "a.b",
    ]
    for invalid_headers in (["Sales(a)", "sales(b)"], ["(note)", "Sales"]):
        with pytest.raises(ValueError, match="empty or collide"):
            cleaning.clean_headers(df.toDF(*invalid_headers))


def test_reshape_treats_column_names_and_separators_as_literals(spark):
    wide_df = constant_frame(
        spark, [(1, " x|y ", None)], "a int, b string, c string"
    ).toDF("value", "a.b", "c`d")
    columns = ["a.b", "c`d"]
    assert (
        reshape.get_value_columns(wide_df, start=1)
        == reshape.get_value_columns(wide_df, lacking="val")
        == columns
    )
    assert_rows_equal(cleaning.trim_columns(wide_df), [(1, "x|y", None)])
    assert_rows_equal(
        reshape.unpivot(wide_df, ["value"], columns, "name", "text"),
        [(1, "a.b", " x|y "), (1, "c`d", None)],
    )
    assert_rows_equal(
        reshape.pack_columns(
            reshape.tag_with_column_name(wide_df, columns), [], columns, "all"
        ),
        [("a.b: x|y ",)],
    )
    assert_rows_equal(
        reshape.split_to_rows(wide_df, "a.b", "|"),
        [(1, None, 1, " x"), (1, None, 2, "y ")],
    )
    assert_rows_equal(
        reshape.split_to_columns(wide_df, "a.b", "|", ["p", "q", "r"]),
        [(1, None, " x", "y ", None)],
    )


def test_ties_share_a_rank_and_nulls_come_last(spark):
    totals_df = constant_frame(
        spark,
        zip("mmmmm", "ABCDE", [30, 20, 20, 10, None]),
        "month string, name string, total int",
    )
    top_df = ranking.top_k_per_group(totals_df, ["month"], "total", 3)
    bottom_df = ranking.bottom_k_per_group(totals_df, ["month"], "total", 2)
    assert_rows_equal(top_df.select("name", "top"), [("A", 1), ("B", 2), ("C", 2)])
    assert_rows_equal(bottom_df.select("name", "top"), [("D", 1), ("B", 2), ("C", 2)])
    assert (
        ranking.rank_in_group(totals_df, ["month"], "total", nulls_first=True)
        .filter("top = 1")
        .first()
        .name
        == "E"
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_and_ranks_match_window_functions_without_partition_skew(
    skewed, by
):
    window = Window.partitionBy(*by)
    totals_df = running_totals(skewed, by, [F.desc("id")], {"so_far": F.col("amount")})
    assert_rows_equal(
        totals_df,
        to_sorted_tuples(
            skewed.withColumn(
                "so_far", F.sum("amount").over(window.orderBy(F.desc("id")))
            )
        ),
    )
    assert max_partition_fraction(totals_df) < 0.4
    expected_ranks_df = skewed.withColumn(
        "place", F.rank().over(window.orderBy(F.desc("amount")))
    )
    assert_rows_equal(
        full_ranking(skewed, by, "amount", "place"), to_sorted_tuples(expected_ranks_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    spark, skewed, small_limits, how
):
    lookup_df = constant_frame(
        spark,
        [("hot", 1), ("hot", 2), ("k3", 3), (None, 4), ("absent", 5)],
        "key string, extra int",
    )
    assert_rows_equal(
        lookup_join(skewed, lookup_df, ["key"], how),
        to_sorted_tuples(skewed.join(lookup_df, "key", how)),
    )


def test_lookup_is_broadcast_when_measured_size_is_small(spark, skewed):
    lookup_df = constant_frame(
        spark, [("hot", ["x" * 1000] * 10)], "key string, extra array<string>"
    )
    assert 10_000 < measure_size_bytes(lookup_df) < 100_000
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, lookup_df, ["key"])
    )


def test_salted_join_distributes_key_skewed_on_both_sides(spark, small_limits):
    left_df = spark.range(150).select(F.lit(1).alias("key"), F.col("id").alias("a"))
    right_df = spark.range(90).select(
        F.lit(1).cast("long").alias("key"), F.col("id").alias("b")
    )
    joined_df = salted_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, [(1, a, b) for a in range(150) for b in range(90)])
    assert max_partition_fraction(joined_df) < 0.4


def test_exact_quantiles(spark):
    rng = random.Random(2)
    sizes = {"hot": 2000, "one": 1, "two": 2, "seven": 7}
    groups = {
        key: sorted(Decimal(int(rng.gauss(0, 30) ** 3)).scaleb(-2) for _ in range(n))
        for key, n in sizes.items()
    }
    quantiles = {
        "low": Fraction(0),
        "third": Fraction(1, 3),
        "half": Fraction(1, 2),
        "high": Fraction(1),
    }
    df = constant_frame(
        spark,
        [(key, v) for key in groups for v in groups[key]],
        "key string, v decimal(18,2)",
    )
    expected = [
        (
            key,
            n,
            *(groups[key][max(1, math.ceil(q * n)) - 1] for q in quantiles.values()),
        )
        for key, n in sizes.items()
    ]
    assert_rows_equal(exact_quantiles(df, ["key"], "v", quantiles), expected)


def test_pairwise_moments_skip_missing_entries(spark):
    vectors = np.random.default_rng(3).integers(0, 4, (500, 3))
    df = constant_frame(spark, zip(vectors.tolist()), "v array<int>")
    x, y = vectors[(vectors[:, 0] > 0) & (vectors[:, 2] > 0)][:, [0, 2]].T
    actual = [
        moment[0, 2]
        for moment in collect_dense_arrays(pairwise_moments(df, "v"), [3, 3])
    ]
    assert actual == [len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y]


def test_connected_components_of_chain_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr("tidymill.operators.components.LINKS_PER_TASK", 150)
    rng = random.Random(4)
    edges = [(f"c{i:04}", f"c{i + 1:04}") for i in range(1500)] + [
        ("hub", f"h{i}") for i in range(1000)
    ]
    edges += [
        (f"r{rng.randrange(600)}", f"r{rng.randrange(600)}") for _ in range(300)
    ] + [("self", "self")]
    rng.shuffle(edges)
    nodes_by_root = defaultdict(list)
    for node, root in connected_components(
        constant_frame(spark, edges, "a string, b string")
    ).collect():
        nodes_by_root[root].append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


@pytest.mark.parametrize(
    "threshold, max_array_size",
    [(Fraction(4, 5), 5_000), (Fraction(4, 5), 20), (Fraction(1, 2), 5_000)],
)
def test_similar_sets_matches_brute_force_jaccard(
    spark, monkeypatch, threshold, max_array_size
):
    monkeypatch.setattr("tidymill.operators.similarity.MAX_ARRAY_SIZE", max_array_size)
    rng = random.Random(5)
    sets = {}
    for cluster in range(60):
        base = rng.sample(range(90), cluster + 1)
        for variant in range(4):
            sets[f"{cluster}.{variant}"] = {
                "common",
                *map(
                    str,
                    base[rng.randint(0, cluster // 6) :]
                    + rng.sample(range(90), variant // 2),
                ),
            }
    members_df = constant_frame(
        spark,
        [(owner, e) for owner in sets for e in sets[owner]] * 2,
        "owner string, element string",
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    expected = [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in overlaps
        if intersection_size >= threshold * union_size
        and min(len(sets[a]), len(sets[b])) >= 3
    ]
    assert len(expected) > 200
    assert_rows_equal(similar_sets(members_df, threshold, min_size=3), expected)


def test_sets_of_frequent_elements_yield_few_candidate_pairs(spark):
    rng = random.Random(6)
    distinct_sets = {tuple(sorted(rng.sample(range(40), 6))) for _ in range(2000)}
    sets_df = constant_frame(
        spark,
        [(i, 6, list(s)) for i, s in enumerate(distinct_sets)],
        "set int, size int, elements array<int>",
    )
    assert candidate_pairs(sets_df, Fraction(4, 5)).count() < 0.005 * math.comb(
        len(distinct_sets), 2
    )
