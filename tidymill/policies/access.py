"""Evaluate the access that current policies allow and deny, individually and in combination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.operators.joins import salted_join
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import get_shuffle_partition_count
from tidymill.policies.coverage import SERVICE, covering_policies
from tidymill.policies.exports import (
    EXPORT_ORDER,
    current,
    enabled_policies,
    items,
    policies,
)

_POLICY_KEY = (*SERVICE, "policy_no")


def _evaluate_policies(
    policies_df: DataFrame, *key_cols: str, memberships: DataFrame | None = None
) -> DataFrame:
    """Compute ``allows`` and ``denies`` flags per policy (identified by ``key_cols``), user and access type.

    An exception list overrides only the corresponding list in the same policy. With ``memberships``,
    an item also applies to the members of its groups at the policy's site.
    """
    accesses_df = (
        items(policies_df, *dict.fromkeys(["site", *key_cols]))
        .select("*", F.inline("accesses"))
        .filter(F.col("is_allowed") & F.isnotnull("access_type"))
    )

    def explode_principals(
        array_col: str, output_col: str, *keep_cols: str
    ) -> DataFrame:
        principals_df = accesses_df.select(
            *dict.fromkeys([*keep_cols, *key_cols]),
            "list_name",
            "access_type",
            F.explode(array_col).alias(output_col)
        )
        return principals_df.dropna(subset=[output_col])

    users_df = explode_principals("users", "user_name")
    if memberships is not None:
        members_df = memberships.select("site", "group_name", "user_name").dropna()
        group_users_df = salted_join(
            explode_principals("user_groups", "group_name", "site"),
            members_df,
            ["site", "group_name"],
        )
        users_df = users_df.unionByName(group_users_df.select(users_df.columns))

    def is_in_list(list_name: str) -> Column:
        return F.bool_or(F.col("list_name") == list_name)

    decisions_df = users_df.groupBy(*key_cols, "user_name", "access_type").agg(
        (is_in_list("policy_items") & ~is_in_list("allow_exceptions")).alias("allows"),
        (is_in_list("deny_policy_items") & ~is_in_list("deny_exceptions")).alias(
            "denies"
        ),
    )
    return decisions_df.filter(F.col("allows") | F.col("denies"))


def access_conflicts(exports_df: DataFrame) -> DataFrame:
    """Label each service, user and access type ``allowed``, ``denied`` or ``conflict`` (both), ignoring resources."""
    allows = F.bool_or("allows")
    denies = F.bool_or("denies")
    verdict = (
        F.when(allows & denies, "conflict").when(allows, "allowed").otherwise("denied")
    )
    return (
        _evaluate_policies(enabled_policies(exports_df), *_POLICY_KEY)
        .groupBy("site", "service", "user_name", "access_type")
        .agg(verdict.alias("verdict"))
    )


def effective_access(
    exports_df: DataFrame, memberships: DataFrame, resources: DataFrame
) -> DataFrame:
    """Resolve the final ``verdict`` (``allowed`` or ``denied``) for each resource, user and access type.

    ``memberships`` has ``site``, ``group_name`` and ``user_name``; for ``resources`` see
    :mod:`tidymill.policies.coverage`. Among the enabled policies that apply to the resource and user,
    the highest priority takes precedence (null counts as 0), and deny overrides allow at equal priority.
    ``policy_id`` is the deciding policy, and ``is_contested`` flags rows with both allow and deny
    decisions. Access without a row in the result is implicitly denied.
    """
    covered_df, _, decisions_df = _evaluate_policies_by_profile(
        exports_df, memberships, resources, "profile"
    )
    decisions = F.col("votes")
    top_decision = F.col("votes")[0]
    verdicts_df = decisions_df.select(
        "profile",
        "user_name",
        "access_type",
        F.when(top_decision["denies"], "denied").otherwise("allowed").alias("verdict"),
        top_decision["policy_id"].alias("policy_id"),
        (F.array_max(decisions["allows"]) & F.array_max(decisions["denies"])).alias(
            "is_contested"
        ),
    )
    return salted_join(
        covered_df.drop("policy_nos"), materialize(verdicts_df), ["profile"]
    ).drop("profile")


def removal_impact(
    exports_df: DataFrame, memberships: DataFrame, resources: DataFrame
) -> DataFrame:
    """Count each current policy ID's covered resources and the changes to :func:`effective_access` if it is removed.

    A verdict can change only when its deciding policy is removed, in which case the top-ranked decision from
    another policy applies. A single pass therefore handles all policies. ``status`` is ``disabled``,
    ``unused`` (covers no resources), ``redundant`` (no user would lose or gain access) or ``needed``.
    """
    _, profile_policies_df, decisions_df = _evaluate_policies_by_profile(
        exports_df, memberships, resources, "profile_no", "site", "n_resources"
    )
    key_cols = ["site", "policy_id"]
    top_decision = F.col("votes")[0]
    fallback = F.get(
        F.filter(
            "votes",
            lambda decision: ~decision["policy_id"].eqNullSafe(
                top_decision["policy_id"]
            ),
        ),
        0,
    )
    changes_df = decisions_df.filter(
        top_decision["denies"] != F.coalesce(fallback["denies"], F.lit(True))
    )
    impact_df = changes_df.groupBy(
        "site", top_decision["policy_id"].alias("policy_id")
    ).agg(
        F.sum(F.when(~top_decision["denies"], F.col("n_resources"))).alias("n_lost"),
        F.sum(F.when(top_decision["denies"], F.col("n_resources"))).alias("n_gained"),
        F.count_distinct("user_name").alias("n_users"),
    )

    # Prune to the two policy fields needed; otherwise Spark shuffles entire exports to find the latest ones.
    policy_flags = F.arrays_zip(
        *(F.col("policies")[name].alias(name) for name in ("policy_id", "is_enabled"))
    )
    pruned_df = exports_df.select("site", *EXPORT_ORDER, policy_flags.alias("policies"))
    policies_df = policies(current(pruned_df), "site").filter(
        F.col("policy_id").isNotNull()
    )
    usage_df = profile_policies_df.select(
        *key_cols, "profile_no", "n_resources"
    ).distinct()
    count_cols = ["n_resources", "n_lost", "n_gained", "n_users"]
    status = (
        F.when(~F.col("is_enabled").eqNullSafe(True), "disabled")
        .when(F.col("n_resources") == 0, "unused")
        .when(F.col("n_users") == 0, "redundant")
        .otherwise("needed")
    )
    return (
        policies_df.groupBy(*key_cols)
        .agg(F.max("is_enabled").alias("is_enabled"))
        .join(
            usage_df.groupBy(*key_cols).agg(F.sum("n_resources").alias("n_resources")),
            key_cols,
            "left",
        )
        .join(impact_df, key_cols, "left")
        .fillna(0, count_cols)
        .select(*key_cols, *count_cols, status.alias("status"))
    )


def _evaluate_policies_by_profile(
    exports_df: DataFrame,
    memberships: DataFrame,
    resources: DataFrame,
    key_col: str,
    *keep_cols: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the covered resources with their ``profile``, each profile's policies, and their ranked decisions.

    Resources covered by the same policies share a profile, so their verdicts are computed once. ``votes`` holds
    the decisions for a profile, user and access type, highest precedence first. These rows far outnumber
    profiles, so they carry only ``key_col`` and ``keep_cols`` from :func:`_build_profiles`.
    """
    enabled_df = enabled_policies(exports_df).fillna(0, ["policy_priority"])
    # Materialize the generated IDs before use so that a task retry cannot change them.
    policies_df = materialize(
        enabled_df.withColumn("policy_key", F.monotonically_increasing_id())
    )
    profile_hash = F.sha2(F.to_json(F.struct("site", "policy_nos")), 256)
    covered_df = materialize(
        covering_policies(policies_df, resources).withColumn("profile", profile_hash)
    )
    joined_df = materialize(_build_profiles(covered_df)).join(
        policies_df.hint("merge"), list(_POLICY_KEY)
    )
    profile_policies_df = materialize(
        joined_df.select(
            key_col,
            *keep_cols,
            "policy_key",
            "policy_no",
            "policy_id",
            "policy_priority"
        )
    )
    decisions_df = materialize(
        _evaluate_policies(policies_df, "policy_key", memberships=memberships)
    )
    decision = F.struct(
        "policy_priority",
        "denies",
        (-F.col("policy_no")).alias("earliness"),
        "policy_id",
        "allows",
    )
    # Repartition first: a group's rows come from different tasks, so map-side aggregation would only wrap each row.
    profile_decisions_df = salted_join(
        profile_policies_df, decisions_df, ["policy_key"]
    )
    repartitioned_df = profile_decisions_df.repartition(
        get_shuffle_partition_count(profile_decisions_df.sparkSession),
        key_col,
        "user_name",
    )
    grouped = repartitioned_df.groupBy(key_col, *keep_cols, "user_name", "access_type")
    return (
        covered_df,
        profile_policies_df,
        grouped.agg(F.sort_array(F.collect_list(decision), asc=False).alias("votes")),
    )


def _build_profiles(covered_df: DataFrame) -> DataFrame:
    """Return one row per ``profile`` and policy, with the profile's ``n_resources`` and unique ``profile_no``."""
    profiles_df = covered_df.groupBy(*SERVICE, "profile", "policy_nos").agg(
        F.count("*").alias("n_resources")
    )
    numbered_df = profiles_df.withColumn("profile_no", F.monotonically_increasing_id())
    return numbered_df.withColumn("policy_no", F.explode("policy_nos")).drop(
        "policy_nos"
    )
