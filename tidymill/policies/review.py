"""Access review reports based on each site's current export."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import is_true
from tidymill.operators.components import connected_components
from tidymill.operators.joins import lookup_join, salted_join
from tidymill.operators.similarity import similar_sets
from tidymill.plans.scratch import materialize
from tidymill.policies.exports import (
    current,
    enabled_policies,
    items,
    explode_user_mentions,
    extract_service_user_pairs,
    policies,
)


def _any_delegate_admin() -> Column:
    return F.bool_or(is_true("delegate_admin")).alias("is_delegate_admin")


def tagged_items(exports: DataFrame) -> DataFrame:
    """Return every user entry in the allow, deny and exception lists, tagged with its list. Duplicates are kept."""
    policy_columns = ("site", "policy_id", "service")
    policy_items = items(policies(current(exports), "site"), *policy_columns)
    return policy_items.select(
        *policy_columns,
        "list_name",
        F.explode("users").alias("user_name"),
        "delegate_admin"
    )


def user_summary(exports: DataFrame) -> DataFrame:
    """Summarize each user's site count, services and delegated admin status.

    Mentions are pre-aggregated to each user's distinct sites and distinct services, so the final
    aggregation receives little more data per user than the service list it outputs.
    """
    mentions = explode_user_mentions(
        policies(current(exports), "site"), "site", "service"
    ).dropna(subset=["service", "user_name"])
    grouped_mentions = mentions.groupingSets(
        [["user_name", "site"], ["user_name", "service"]],
        "user_name",
        "site",
        "service",
    )
    return (
        grouped_mentions.agg(_any_delegate_admin())
        .groupBy("user_name")
        .agg(
            F.count("site").alias("n_sites"),
            F.count("service").alias("n_services"),
            F.sort_array(F.collect_list("service")).alias("services"),
            F.bool_or("is_delegate_admin").alias("is_delegate_admin"),
        )
    )


def wildcard_grants(exports: DataFrame) -> DataFrame:
    """Return the users listed in enabled policies whose resources are all service-wide wildcards."""

    def is_wildcard(resource: Column) -> Column:
        return is_true(
            F.arrays_overlap(resource["patterns"], F.lit(["*", "/*"]))
        ) & ~is_true(resource["is_excludes"])

    resources = F.array_compact("resources")
    wildcard_policies = enabled_policies(exports).filter(
        (F.size(resources) > 0) & F.forall(resources, is_wildcard)
    )
    mentions = explode_user_mentions(wildcard_policies, "site", "service").filter(
        F.col("user_name").isNotNull()
    )
    return mentions.groupBy("site", "service", "user_name").agg(_any_delegate_admin())


def path_overlaps(exports: DataFrame) -> DataFrame:
    """Find pairs of enabled policies on a service where a recursive path of the outer covers a path of the inner.

    Each path is expanded to itself and its ancestors as join keys, so the join matches only actual overlaps.
    """
    policy_columns = ("site", "service", "policy_id")
    paths = materialize(
        enabled_policies(exports)
        .select(*policy_columns, F.inline("resources"))
        .filter((F.col("kind") == "path") & ~is_true("is_excludes"))
        .select(*policy_columns, "is_recursive", F.explode("patterns").alias("pattern"))
        .dropna(subset=["policy_id", "pattern"])
        .groupBy(*policy_columns, F.rtrim("pattern", F.lit("/*")).alias("path"))
        .agg(F.bool_or("is_recursive").alias("is_recursive"))
    )
    segments = F.split("path", "/")
    inner_prefixes = (
        paths.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(segments))))
        .select(
            *policy_columns,
            F.array_join(F.slice(segments, 1, F.col("depth")), "/").alias("path")
        )
        .withColumnRenamed("policy_id", "inner_policy_id")
    )
    outer_paths = paths.filter("is_recursive").withColumnRenamed(
        "policy_id", "outer_policy_id"
    )
    return (
        salted_join(inner_prefixes, outer_paths, ["site", "service", "path"])
        .select("site", "service", "outer_policy_id", "inner_policy_id")
        .filter(F.col("outer_policy_id") != F.col("inner_policy_id"))
        .distinct()
    )


def similar_users(
    exports: DataFrame, threshold: Fraction = Fraction(4, 5), min_services: int = 3
) -> DataFrame:
    """Return all pairs of users whose service sets have a Jaccard similarity of at least ``threshold``."""
    memberships = extract_service_user_pairs(current(exports)).select(
        "user_name", "service"
    )
    return similar_sets(memberships, threshold, min_services).toDF(
        "user_a", "user_b", "n_shared", "similarity"
    )


def access_components(exports: DataFrame) -> DataFrame:
    """Find the connected components of the user-service graph, each named after its first service in sort order."""
    # A one-letter prefix avoids collisions between user and service names, and sorts services first.
    edges = extract_service_user_pairs(current(exports)).select(
        F.concat(F.lit("u"), "user_name"), F.concat(F.lit("s"), "service")
    )
    nodes = connected_components(edges)
    node = F.col("node")
    is_user = node.startswith("u")
    components = nodes.groupBy("root").agg(
        F.substr(F.min(node), F.lit(2)).alias("component"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_services"),
    )
    return lookup_join(nodes, components, ["root"]).select(
        F.when(is_user, "user").otherwise("service").alias("node_type"),
        F.substr(node, F.lit(2)).alias("node_name"),
        "component",
        "n_users",
        "n_services",
    )
