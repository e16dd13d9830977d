"""Match policies to the service resources they cover.

A policy covers a resource in the same site and service if the resource matches every element of the policy's
``resources``; a policy with no elements covers nothing. A resource matches an element if any pattern matches its
name of that kind or, for an exclusion element, if none does. ``*`` matches any text, and a recursive pattern
also matches all descendant paths. A resource with no name of that kind matches only a plain ``*``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import is_true
from tidymill.operators.joins import lookup_join, salted_join
from tidymill.plans.scratch import materialize

SERVICE = ("site", "service")

# Checking a name against this many policies' prefixes is cheaper than shuffling its resource once per prefix length.
_FILED_TOGETHER = 32


def covering_policies(policies: DataFrame, resources: DataFrame) -> DataFrame:
    """Return ``site``, ``service``, ``resource_id`` and the sorted covering ``policy_nos`` for each covered resource.

    To avoid a cross join, each policy is indexed by the literal prefixes (the text before the first wildcard) of
    its most selective element. Resource names are truncated only to the prefix lengths indexed for their service,
    and the candidate pairs from that equi-join are checked against the full patterns. The first few policies of
    a site share an empty join key, so a single resource row joins to all of them. They retain their ``anchors``,
    which are checked after the join.
    """
    scoped_df = policies.select(
        *SERVICE,
        "policy_no",
        F.transform(F.array_compact("resources"), _normalize_element).alias("scope"),
    )
    keyed_df = scoped_df.filter(F.size("scope") > 0).withColumn(
        "anchors", _prefix_keys(F.col("scope"))
    )
    uses_shared_key = F.col("policy_no") <= _FILED_TOGETHER
    policy_index_df = materialize(
        keyed_df.select(
            *SERVICE,
            "policy_no",
            F.transform("scope", lambda element: element.dropFields("patterns")).alias(
                "scope"
            ),
            F.when(uses_shared_key, F.col("anchors")).alias("anchors"),
            F.inline(
                F.when(uses_shared_key, _match_all_prefix_keys()).otherwise(
                    F.col("anchors")
                )
            ),
        )
    )
    prefix_lengths_df = policy_index_df.groupBy(*SERVICE).agg(
        F.collect_set(F.struct("kind", F.length("stem").alias("length"))).alias("cuts")
    )

    name = F.coalesce(_resource_name(F.col("kind")), F.lit(""))
    resource_prefixes_df = (
        lookup_join(
            resources.select(*SERVICE, "resource_id", "parts"),
            prefix_lengths_df,
            SERVICE,
        )
        .select(*SERVICE, "resource_id", "parts", F.inline("cuts"))
        .filter(F.length(name) >= F.col("length"))
        .withColumn("stem", F.left(name, "length"))
    )
    candidates_df = salted_join(
        resource_prefixes_df, policy_index_df, [*SERVICE, "kind", "stem"]
    )
    covered_df = candidates_df.filter(
        (F.isnull("anchors") | F.exists("anchors", _matches_prefix))
        & F.forall("scope", _matches_element)
    )
    return covered_df.groupBy(*SERVICE, "resource_id").agg(
        F.sort_array(F.collect_set("policy_no")).alias("policy_nos")
    )


def _normalize_element(element: Column) -> Column:
    """Expand an element's recursive patterns and add the equivalent SQL ``LIKE`` patterns."""
    raw_patterns = F.coalesce(F.array_compact(element["patterns"]), F.array())
    folders = F.transform(raw_patterns, lambda pattern: F.rtrim(pattern, F.lit("/")))
    descendant_patterns = F.transform(
        folders, lambda folder: F.concat(folder, F.lit("/*"))
    )
    patterns = F.when(
        element["is_recursive"], F.concat(folders, descendant_patterns)
    ).otherwise(raw_patterns)
    like_patterns = F.transform(
        patterns,
        lambda pattern: F.translate(
            F.regexp_replace(pattern, r"[\\%_]", r"\\$0"), "*", "%"
        ),
    )
    return F.struct(
        element["kind"].alias("kind"),
        patterns.alias("patterns"),
        like_patterns.alias("likes"),
        is_true(element["is_excludes"]).alias("is_excludes"),
    )


def _prefix_keys(scope: Column) -> Column:
    """Return the (``kind``, ``stem``) join keys of the element whose shortest prefix is longest.

    Exclusion elements and elements with an empty prefix are skipped. If none remain, return the match-all key.
    """

    def score_element(element: Column) -> Column:
        prefixes = F.array_distinct(
            F.transform(
                element["patterns"], lambda pattern: F.substring_index(pattern, "*", 1)
            )
        )
        join_keys = F.transform(
            prefixes,
            lambda prefix: F.struct(
                element["kind"].alias("kind"), prefix.alias("stem")
            ),
        )
        min_prefix_length = F.array_min(
            F.transform(prefixes, lambda prefix: F.length(prefix))
        )
        return F.when(
            ~element["is_excludes"] & (min_prefix_length > 0),
            F.struct(min_prefix_length, join_keys.alias("anchors")),
        )

    return F.coalesce(
        F.array_max(F.transform(scope, score_element))["anchors"],
        _match_all_prefix_keys(),
    )


def _match_all_prefix_keys() -> Column:
    return F.array(F.struct(F.lit("").alias("kind"), F.lit("").alias("stem")))


def _matches_prefix(anchor: Column) -> Column:
    """Check whether the resource name starts with the prefix in ``anchor``, which is far cheaper than a full match."""
    return F.startswith(
        F.coalesce(_resource_name(anchor["kind"]), F.lit("")), anchor["stem"]
    )


def _resource_name(kind: Column) -> Column:
    """Return the resource's first non-null name of the given kind."""
    return F.get(
        F.filter(
            "parts", lambda part: (part["kind"] == kind) & part["name"].isNotNull()
        ),
        0,
    )["name"]


def _matches_element(element: Column) -> Column:
    name = _resource_name(element["kind"])
    is_exclusion = element["is_excludes"]
    matches_all = F.array_contains(element["likes"], "%") & ~is_exclusion
    is_matched = F.exists(element["likes"], lambda pattern: F.like(name, pattern))
    return F.when(name.isNull(), matches_all).otherwise(is_matched != is_exclusion)
