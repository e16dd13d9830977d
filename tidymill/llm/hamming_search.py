"""Exact nearest-neighbour search over binary codes using multi-index hashing.

Each code is split into m segments, each indexed in its own table. Pass r probes every key at distance r
from a query's segments. Any code still unseen differs by more than r bits in every segment, so all
distances below m * (r + 1) are covered. A query terminates once its k-th verified distance is below
that bound (Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index
hashing", 2014). Identical codes are indexed once and searched once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.operators.joins import lookup_join, salted_join
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import get_shuffle_partition_count

BROADCAST_PROBE_BYTES = 16 << 20


def binarize_vector(vector: Column, segment_bits: int = 16) -> Column:
    """Encode each element as one bit, set if positive, and pack the bits into an array of segments.

    Null and NaN elements map to 0. A null vector returns a null code, and an empty vector an empty code.
    """
    bits = F.transform(
        vector, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
    )
    segments = F.regexp_extract_all(
        F.array_join(bits, ""), F.lit(f".{{1,{segment_bits}}}"), 0
    )
    return F.transform(
        segments,
        lambda digits: F.conv(F.rpad(digits, segment_bits, "0"), 2, 10).cast("long"),
    )


def find_nearest_codes(
    queries: DataFrame, corpus: DataFrame, k: int = 10, segment_bits: int = 16
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``id`` and Hamming ``distance``.

    Both inputs need ``id`` and ``code``, an array of ``segment_bits``-bit integers. The search is always
    exact, and is fastest when ``segment_bits`` is close to log2 of the corpus row count.

    Ties are broken by id, nulls last. A query that is also in the corpus matches itself. Null and empty codes
    are ignored in both inputs, and null or missing segments count as zero. Duplicate (id, code) pairs count
    once. If the corpus has fewer than ``k`` rows, all are returned. Empty input returns no rows.
    """
    if k < 1 or not 1 <= segment_bits <= 32:
        raise ValueError("k must be positive and segment_bits between 1 and 32")
    queries, corpus = (
        materialize(df.select("id", "code")).filter(F.size("code") > 0)
        for df in (queries, corpus)
    )
    n_segments = queries.union(corpus).agg(F.max(F.size("code"))).first()[0] or 1
    segments = (
        F.coalesce(F.get("code", i), F.lit(0)).cast("long") for i in range(n_segments)
    )
    code = F.array(
        *(segment.bitwiseAND((1 << segment_bits) - 1) for segment in segments)
    )

    # Among rows that share a code, only the k smallest ids can appear in any query's top k.
    index = materialize(
        _top_k_per_group(
            corpus.select("id", code.alias("code")).distinct(), "code", [], k
        ).drop("rank")
    )
    query_codes = queries.select(
        F.col("id").alias("query_id"), code.alias("query")
    ).distinct()
    neighbors = _search_index(
        query_codes.select("query").distinct(),
        index,
        min(k, index.count()),
        n_segments,
        segment_bits,
    )
    return lookup_join(query_codes, neighbors, ["query"]).select(
        "query_id", "rank", "id", "distance"
    )


def _search_index(
    queries: DataFrame, index: DataFrame, k: int, n_segments: int, segment_bits: int
) -> DataFrame:
    postings = index.select("id", "code", F.posexplode("code").alias("segment", "key"))
    segment_distances = [
        F.bit_count(F.col("query")[i].bitwiseXOR(F.col("code")[i]))
        for i in range(n_segments)
    ]
    distance = sum(segment_distances).alias("distance")
    # To avoid duplicates, emit a pair only at its first match: the first segment with the minimum distance.
    first_match = F.array_min(
        F.array(*(dist * n_segments + i for i, dist in enumerate(segment_distances)))
    )

    pending = materialize(queries.withColumn("bound", F.lit(n_segments * segment_bits)))
    columns = ["query", "id", "distance"]
    results = partial_results = index.limit(0).select(
        F.col("code").alias("query"), "id", F.lit(0).alias("distance")
    )
    for radius in range(segment_bits + 1):
        n_probes = pending.count() * n_segments * math.comb(segment_bits, radius)
        if not n_probes or not k:
            break
        probes = _generate_probes(pending, radius, segment_bits)
        if n_probes * (64 + 8 * n_segments) <= BROADCAST_PROBE_BYTES:
            candidates = postings.join(F.broadcast(probes), ["segment", "key"])
        else:
            candidates = salted_join(postings, probes, ["segment", "key"])
        verified = candidates.filter(
            (distance <= F.col("bound"))
            & (first_match == radius * n_segments + F.col("segment"))
        )

        nearest = _top_k_per_group(
            partial_results.union(verified.select("query", "id", distance)),
            "query",
            ["distance"],
            k,
        )
        kth_distance = F.max(F.when(F.col("rank") == k, F.col("distance"))).over(
            Window.partitionBy("query")
        )
        nearest = materialize(nearest.withColumn("kth", kth_distance))
        is_complete = (F.col("kth") < n_segments * (radius + 1)).eqNullSafe(True)
        results = results.union(nearest.filter(is_complete).select(columns))
        partial_results = nearest.filter(~is_complete).select(columns)
        with_bounds = pending.join(nearest.filter(F.col("rank") == k), "query", "left")
        pending = materialize(
            with_bounds.filter(~is_complete).select(
                "query", F.least("kth", "bound").alias("bound")
            )
        )
    return _top_k_per_group(results, "query", ["distance"], k)


def _generate_probes(queries: DataFrame, radius: int, segment_bits: int) -> DataFrame:
    """Generate every ``key`` at a Hamming distance of exactly ``radius`` from each query segment."""
    probes = queries.select(
        "*", F.posexplode("query").alias("segment", "key"), F.lit(-1).alias("bit")
    )
    for flips_left in range(radius, 0, -1):
        higher_bits = F.sequence(F.col("bit") + 1, F.lit(segment_bits - flips_left))
        probes = probes.withColumn("bit", F.explode(higher_bits)).withColumn(
            "key", F.expr("key ^ shiftleft(1L, bit)")
        )
        if flips_left == radius:
            # A few queries fan out into many probes, so repartition before exploding further.
            probes = probes.repartition(
                get_shuffle_partition_count(queries.sparkSession),
                "query",
                "segment",
                "bit",
            )
    return probes.drop("bit")


def _top_k_per_group(
    df: DataFrame, group: str, order_cols: list[str], k: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(group).orderBy(*order_cols, F.asc_nulls_last("id"))
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
