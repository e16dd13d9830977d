"""URL filtering with allow/block lists and association rules, using only DataFrame functions.

Spark's FP-growth mines frequent token itemsets from blocked URLs. Itemsets that meet the support
and confidence thresholds become rules, unless a proper subset is already a rule. Rules are matched
through an inverted index keyed on each rule's rarest token, so a URL is compared with only a few
candidate rules.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.llm.corpus import typed_literal
from tidymill.operators.joins import lookup_join
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import prevent_filter_pushdown, get_shuffle_partition_count

ALLOW, BLOCK = "allow", "block"

# Maximum tokens per basket passed to FP-growth, which enumerates every subset of a frequent basket.
_BASKET_TOKENS = 12


class ListedRule(NamedTuple):
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and the matching ``rule`` and ``verdict`` for each input row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path follows, up
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule applies, with
    ties going to block rules. If no rule matches, rule and verdict are null. Other input columns are ignored.
    """
    host, path = (
        F.regexp_extract(
            F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group_index
        )
        for group_index in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = prevent_filter_pushdown(
        pages.select(
            "page_id",
            F.col("url").cast("string"),
            host.alias("host"),
            path.alias("path"),
        )
    )

    def matches_url(rule: Column) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & F.col("path").startswith(rule["path"])

    sorted_rules = sorted(
        listed_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rules_type = "array<struct<verdict: string, host: string, path: string>>"
    matched = parsed.withColumn(
        "won",
        F.get(
            F.filter(
                typed_literal([rule._asdict() for rule in sorted_rules], rules_type),
                matches_url,
            ),
            0,
        ),
    )
    return matched.select(
        *parsed.columns, F.concat("won.host", "won.path").alias("rule"), "won.verdict"
    )


def url_tokens(url: Column) -> Column:
    """Extract distinct lowercase alphanumeric tokens, such as ``host:net``, ``path:en`` or ``query:ref``."""

    def tokenize(component: str, group_index: int) -> Column:
        text = F.regexp_extract(
            F.lower(F.coalesce(url, F.lit(""))),
            "://([^/?#]*)([^?#]*)([^#]*)",
            group_index,
        )
        tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{component}:"), token)
        )

    return F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    ).alias("tokens")


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    max_tokens: int = 3,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Mine block rules (``items``, ``support``, ``confidence``, ``token``) from ``url`` and ``verdict`` columns.

    A rule has up to ``max_tokens`` items and is indexed by ``token``. The blocked URLs it matches must number
    at least ``min_urls`` and make up at least ``min_support`` of all labelled URLs and ``min_confidence`` of
    its labelled matches. Duplicate rows are counted separately.

    Labels are usually a biased sample: blocking two directories of a site says nothing about its other
    pages. At least ``min_coverage`` of the rows a rule matches must therefore be labelled. For randomly
    sampled labels, set it to 0 or drop the unlabelled rows.
    """
    is_blocked = (F.col("verdict") == BLOCK).alias("blocked")
    tokenized = labelled_urls.select(url_tokens(F.col("url")), is_blocked)
    baskets = materialize(
        tokenized.withColumn("basket", F.monotonically_increasing_id())
    )
    n_urls = F.col("n_urls")
    n_labelled = F.col("n_labelled")
    n_blocked = F.col("n_blocked")
    count_exprs = [
        F.count("*").alias("n_urls"),
        F.count("blocked").alias("n_labelled"),
        F.count_if("blocked").alias("n_blocked"),
    ]
    totals = baskets.agg(*count_exprs).first()
    min_count = max(min_urls, math.ceil(min_support * totals.n_labelled), 1)
    is_frequent = n_blocked >= min_count
    is_confident = (n_blocked >= min_confidence * n_labelled) & (
        n_labelled >= min_coverage * n_urls
    )

    postings = baskets.select("basket", "blocked", F.explode("tokens").alias("token"))
    frequent_tokens = materialize(
        postings.groupBy("token")
        .agg(*count_exprs)
        .filter(is_frequent & (n_urls < totals.n_urls))
    )
    # Skip tokens that are already rules on their own, since any superset would be redundant.
    grouped_postings = lookup_join(
        postings, frequent_tokens.filter(~is_confident), ["token"], stored=True
    ).groupBy("basket", "blocked")
    pruned_baskets = materialize(
        grouped_postings.agg(F.collect_list(F.struct("n_urls", "token")).alias("items"))
    )
    rarest_token = F.array_min("items")["token"].alias("token")
    items = F.sort_array("items.token").alias("items")
    candidates = materialize(
        _find_frequent_itemsets(
            pruned_baskets.filter("blocked"), min_count, max_tokens
        ).select(rarest_token, items)
    )
    matched = _match_rules(
        pruned_baskets.select("blocked", F.col("items.token").alias("tokens")),
        candidates,
    )
    candidate_counts = matched.groupBy("token", "items").agg(*count_exprs)
    strong_rules = materialize(
        candidate_counts.unionByName(
            frequent_tokens.withColumn("items", F.array("token"))
        ).filter(is_frequent & is_confident)
    )

    subset_matches = _match_rules(
        strong_rules.select(F.col("items").alias("tokens")), strong_rules
    ).filter(F.size("items") < F.size("tokens"))
    return strong_rules.join(
        subset_matches.select(F.col("tokens").alias("items")), "items", "left_anti"
    ).select(
        "items",
        (n_blocked / max(totals.n_labelled, 1)).alias("support"),
        (n_blocked / n_labelled).alias("confidence"),
        "token",
    )


def filter_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Run :func:`apply_listed_rules`, then block unlisted URLs that match a mined rule and allow those that do not.

    ``mined_rule`` and ``confidence`` describe the best match: highest confidence, then highest support, then
    item sort order. All tokens are matched regardless of URL length, and null or empty URLs are allowed.
    IDs may be null or duplicated; each row gets its own result. Empty input returns no rows.
    """
    list_results = apply_listed_rules(pages, listed_rules)
    mined_rules = materialize(mined_rules)
    url_hash = F.sha2("url", 256).alias("digest")
    unlisted_urls = list_results.filter(F.col("verdict").isNull()).select(
        url_hash, url_tokens(F.col("url"))
    )
    # Keep only tokens used by a rule, which bounds the matching input even for very long URLs.
    rule_tokens = mined_rules.select(F.explode("items").alias("token")).distinct()
    postings = lookup_join(
        unlisted_urls.select("digest", F.explode("tokens").alias("token")),
        rule_tokens,
        ["token"],
    )
    pruned_baskets = postings.groupBy("digest").agg(
        F.collect_set("token").alias("tokens")
    )

    priority = F.struct(
        -F.col("confidence"),
        -F.col("support"),
        F.col("items").alias("mined_rule"),
        "confidence",
    )
    best_matches = (
        _match_rules(pruned_baskets, mined_rules)
        .groupBy("digest")
        .agg(F.min(priority).alias("best"))
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("best").isNull(), ALLOW).otherwise(BLOCK)
    )
    # With both sides materialized, AQE can split partitions skewed by a heavily duplicated URL.
    joined = list_results.select("*", url_hash).join(
        materialize(best_matches).hint("merge"), "digest", "left"
    )
    return joined.withColumn("verdict", verdict).select(
        *list_results.columns, "best.mined_rule", "best.confidence"
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every materialized rule whose ``items`` are a subset of its ``tokens``."""
    exploded = baskets.withColumn("token", F.explode("tokens"))
    has_all_items = F.forall("items", lambda item: F.array_contains("tokens", item))
    return lookup_join(exploded, rules, ["token"], stored=True).filter(has_all_items)


def _find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Find all itemsets of size 2 to ``max_tokens`` that occur in at least ``min_count`` baskets.

    Long baskets are sliced and replaced by every combination of ``max_tokens`` slices. Each subset up to
    that size appears in at least one combination, so none is missed, but false positives are possible.
    """
    slice_size = max(_BASKET_TOKENS // max_tokens, 1)
    n_slices = F.greatest(
        F.ceil(F.size("items") / slice_size).cast("int"), F.lit(max_tokens)
    )
    combinations = baskets.select(
        F.sort_array("items").alias("items"), F.slice("items", 1, 0).alias("chosen")
    )
    combinations = combinations.withColumn("slice", F.lit(-1))
    for remaining in range(max_tokens, 0, -1):
        combinations = combinations.withColumn(
            "slice", F.explode(F.sequence(F.col("slice") + 1, n_slices - remaining))
        )
        combinations = combinations.withColumn(
            "chosen",
            F.concat(
                "chosen", F.slice("items", F.col("slice") * slice_size + 1, slice_size)
            ),
        )
    transactions = materialize(combinations.select(F.col("chosen").alias("items")))

    n_transactions = transactions.count()
    if n_transactions < min_count:
        return transactions.limit(0)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_transactions,
        numPartitions=get_shuffle_partition_count(baskets.sparkSession),
    )
    return (
        fp_growth.fit(transactions)
        .freqItemsets.filter(F.size("items").between(2, max_tokens))
        .select("items")
    )
