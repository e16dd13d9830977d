"""Role mining: deriving roles from recurring sets of users in policy items.

A role is a set of users within one site. It replaces its members in an item only if the item lists
all of them, and any remaining users stay listed directly, so no access is granted or revoked.
A role is proposed only if it saves more names in the policies than its definition adds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.operators.ranking import first_k_per_group
from tidymill.plans.scratch import materialize, stored_step
from tidymill.policies.exports import current, policies


def _fingerprint(users: Column | str) -> Column:
    """Hash a sorted user list into a compact key, to avoid copying a long list once per member."""
    return F.sha2(F.to_json(users), 256)


def _role_name(members: Column | str) -> Column:
    return F.concat(F.lit("role_"), _fingerprint(members).substr(1, 12))


def _assign_roles(exports: DataFrame) -> DataFrame:
    """Return each current item that lists users, with its ``roles`` as member lists and remaining users in ``left``.

    Iterates until no item gains a role. A site enters the next iteration only if one of its items gained one.
    """
    policy_columns = ("site", "service", "policy_no", "policy_id")
    items = (
        policies(current(exports), "site")
        .select(
            *policy_columns,
            F.posexplode("policy_items.users").alias("position", "users"),
        )
        .select(
            *policy_columns,
            (F.col("position") + 1).alias("item_no"),
            F.array().cast("array<array<string>>").alias("roles"),
            F.sort_array(F.array_distinct(F.array_compact("users"))).alias("left"),
        )
        .filter(F.size("left") > 0)
    )
    items = materialize(items.withColumn("list", _fingerprint("left")))
    converged_items = items.limit(0)
    while not (assignments := _best_roles(items)).isEmpty():
        active_sites = assignments.select("site").distinct()
        converged_items = converged_items.unionByName(
            items.join(active_sites, "site", "left_anti")
        )
        active_items = items.join(active_sites, "site", "left_semi").join(
            assignments, ["site", "list"], "left"
        )
        items = materialize(
            _apply_roles(active_items).withColumn("list", _fingerprint("left"))
        )
    return _with_co_occurrence_roles(converged_items.unionByName(items))


def _with_co_occurrence_roles(items: DataFrame) -> DataFrame:
    """Group remaining users with identical item sets into roles. These are disjoint, so all apply in one pass."""
    item_key = ["site", "policy_no", "item_no"]
    role_size = F.size("members")
    items = materialize(items)
    item_users = items.select(*item_key, F.explode("left").alias("user"))
    item_set_hash = _fingerprint(
        F.sort_array(F.collect_list(F.struct("policy_no", "item_no")))
    ).alias("places")
    new_roles = (
        item_users.groupBy("site", "user")
        .agg(item_set_hash, F.count("*").alias("n_items"))
        .groupBy("site", "places", "n_items")
        .agg(
            F.min("user").alias("user"),
            F.sort_array(F.collect_list("user")).alias("members"),
        )
        .filter(F.col("n_items") * (role_size - 1) > role_size)
    )
    assignments = (
        item_users.join(new_roles, ["site", "user"])
        .groupBy(item_key)
        .agg(F.collect_list("members").alias("teams"))
    )
    return _apply_roles(items.join(assignments, item_key, "left"))


def _apply_roles(items: DataFrame) -> DataFrame:
    """Append each item's ``teams``, if any, to its ``roles`` and remove their members from ``left``."""
    new_roles = F.coalesce(F.sort_array("teams"), F.array())
    updated_columns = {
        "roles": F.concat("roles", new_roles),
        "left": F.array_except("left", F.flatten(new_roles)),
    }
    return items.withColumns(updated_columns).drop("teams")


def _candidate_roles(items: DataFrame) -> DataFrame:
    """Return each site's candidate roles: its items' distinct lists of remaining users, and the roles found so far."""
    remaining_users = items.select(
        "site", F.col("left").alias("members"), F.lit(False).alias("is_role")
    )
    return (
        remaining_users.union(items.select("site", F.explode("roles"), F.lit(True)))
        .filter(F.size("members") > 1)
        .groupBy("site", "members")
        .agg(
            F.count_if(~F.col("is_role")).alias("n_items"),
            F.bool_or("is_role").alias("is_role"),
        )
        .withColumns({"role": _fingerprint("members"), "size": F.size("members")})
    )


def _find_containing_lists(candidates: DataFrame) -> DataFrame:
    """Pair each candidate ``role`` with every ``list`` that contains all its members (a set containment join).

    A candidate is checked only against the lists that contain its least frequent member.
    """
    memberships = candidates.withColumn("user", F.explode("members")).drop("members")
    list_users = memberships.filter(F.col("n_items") > 0).select(
        "site", F.col("role").alias("list"), "user", "n_items"
    )
    user_frequency = F.count("*").over(Window.partitionBy("site", "user"))
    rarest_members = first_k_per_group(
        memberships.withColumn("popularity", user_frequency),
        ["site", "role"],
        ["popularity", "user"],
        1,
    )
    return (
        rarest_members.select("site", "role", "user")
        .join(list_users, ["site", "user"])
        .drop("user")
        .join(memberships.drop("n_items"), ["site", "role"])
        .join(list_users, ["site", "list", "user"], "left_semi")
        .groupBy("site", "role", "size", "is_role", "list", "n_items")
        .count()
        .filter(F.col("count") == F.col("size"))
    )


@stored_step
def _best_roles(items: DataFrame) -> DataFrame:
    """Select, as ``teams``, the roles in each ``list`` that save more names site-wide than any role they overlap."""
    candidates = materialize(_candidate_roles(items))
    role_size = F.col("size")
    definition_cost = F.when(F.col("is_role"), 0).otherwise(role_size)
    net_saving = (
        F.sum("n_items").over(Window.partitionBy("site", "role")) * (role_size - 1)
        - definition_cost
    )
    matches = (
        _find_containing_lists(candidates)
        .withColumn("saving", net_saving)
        .filter(F.col("saving") > 0)
    )
    user_matches = matches.join(
        candidates.select("site", "role", F.explode("members").alias("user")),
        ["site", "role"],
    )
    best_per_user = first_k_per_group(
        user_matches, ["site", "list", "user"], [F.desc("saving"), "role"], 1
    )
    selected_roles = (
        best_per_user.groupBy("site", "role", "size", "is_role", "list", "n_items")
        .count()
        .filter(F.col("count") == role_size)
    )
    # Recompute the saving, since some lists that contain a role may have been assigned a different one.
    accepted_roles = selected_roles.withColumn("saving", net_saving).filter(
        F.col("saving") > 0
    )
    return (
        accepted_roles.join(candidates, ["site", "role"])
        .groupBy("site", "list")
        .agg(F.collect_list("members").alias("teams"))
    )


def proposed_roles(exports: DataFrame) -> DataFrame:
    """Return one row per role with its ``members``, its usage, and the ``names_saved`` net of its definition."""
    assignments = _assign_roles(exports).withColumn("members", F.explode("roles"))
    role_size = F.size("members")
    n_items = F.count("*")
    roles = assignments.groupBy("site", "members").agg(
        F.sort_array(F.collect_set("service")).alias("services"),
        F.sort_array(F.collect_set("policy_id")).alias("policy_ids"),
        n_items.alias("n_items"),
        (n_items * (role_size - 1) - role_size).alias("names_saved"),
    )
    return roles.select("site", _role_name("members").alias("role"), *roles.columns[1:])


def rewritten_items(exports: DataFrame) -> DataFrame:
    """Return each item with its proposed ``roles`` and the ``users`` it would still list directly."""
    return _assign_roles(exports).select(
        "site",
        "service",
        "policy_no",
        "policy_id",
        "item_no",
        F.transform("roles", _role_name).alias("roles"),
        F.col("left").alias("users"),
    )
