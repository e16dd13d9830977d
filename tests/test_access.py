"""Check effective access against handwritten cases and a brute-force reference. All users and policies are synthetic."""

import re
from collections import defaultdict
from datetime import datetime
from itertools import product
from unittest.mock import patch

import pytest

from tests.support import assert_rows_equal, get_physical_plan, run_sql
from tidymill.plans.shaping import constant_frame
from tidymill.policies import access, coverage, queries
from tidymill.policies.duckdb_sql import EXPORT_CTES
from tidymill.sources.datasets import SCHEMAS


def make_view_policy_items(*users, groups=()):
    return [
        {
            "accesses": [{"access_type": "view", "is_allowed": True}],
            "users": users,
            "user_groups": groups,
        }
    ]


def policy(policy_id, scope, **overrides):
    resources = [
        {"kind": kind, "patterns": [pattern], "is_recursive": kind == "path"}
        for kind, pattern in scope.items()
    ]
    return {
        "policy_id": policy_id,
        "service": "lake",
        "is_enabled": True,
        "resources": resources,
        **overrides,
    }


def make_access_tables(spark, policies, resources, members=()):
    resource_rows = [
        (
            i,
            "site",
            "lake",
            [{"kind": kind, "name": name} for kind, name in parts.items()],
        )
        for i, parts in enumerate(resources)
    ]
    return (
        constant_frame(
            spark,
            [(1, "site", datetime(2023, 1, 1), policies)],
            SCHEMAS["policy_exports"],
        ),
        constant_frame(
            spark, members, "site string, group_name string, user_name string"
        ),
        constant_frame(spark, resource_rows, SCHEMAS["service_resources"]),
    )


def test_applies_recursive_paths_denials_exceptions_priorities_and_site_scoped_groups(
    spark, small_limits
):
    policies = [
        policy(
            1,
            {"path": "/data/"},
            policy_items=make_view_policy_items("ann", "bob", groups=["team"]),
        ),
        policy(
            2,
            {"path": "/data/pay"},
            deny_policy_items=make_view_policy_items("ann", "bob", "cy"),
            deny_exceptions=make_view_policy_items("bob"),
        ),
        policy(
            3,
            {"path": "/data/pay/own"},
            policy_items=make_view_policy_items("ann"),
            policy_priority=1,
        ),
        policy(4, {"path": "/database"}, policy_items=make_view_policy_items("dee")),
        policy(5, {"path": "/database"}, policy_items=make_view_policy_items("dee")),
        policy(
            6,
            {"path": "/"},
            deny_policy_items=make_view_policy_items("dee"),
            is_enabled=False,
        ),
        policy(7, {"path": "/gone"}, policy_items=make_view_policy_items("dee")),
    ]
    folders = [
        {"path": path}
        for path in ("/data", "/data/pay", "/data/pay/own/2023", "/database")
    ]
    tables = make_access_tables(
        spark,
        policies,
        folders,
        [("site", "team", "cy"), ("another site", "team", "eve")],
    )
    assert_rows_equal(
        access.effective_access(*tables).select(
            "resource_id", "user_name", "verdict", "policy_id"
        ),
        [(0, user, "allowed", 1) for user in ("ann", "bob", "cy")]
        + [(1, "ann", "denied", 2), (1, "bob", "allowed", 1), (1, "cy", "denied", 2)]
        + [
            (2, "ann", "allowed", 3),
            (2, "bob", "allowed", 1),
            (2, "cy", "denied", 2),
            (3, "dee", "allowed", 4),
        ],
    )
    assert_rows_equal(
        access.removal_impact(*tables).drop("site"),
        [
            (1, 3, 5, 0, 3, "needed"),
            (2, 2, 0, 3, 2, "needed"),
            (3, 1, 1, 0, 1, "needed"),
        ]
        + [
            (4, 1, 0, 0, 0, "redundant"),
            (5, 1, 0, 0, 0, "redundant"),
            (6, 0, 0, 0, 0, "disabled"),
        ]
        + [(7, 0, 0, 0, 0, "unused")],
    )


def test_handles_overlapping_wildcards_and_missing_resource_kinds(spark):
    policies = [
        policy(
            1,
            {"schema": "sales", "relation": "*"},
            policy_items=make_view_policy_items("ann", "bob"),
        ),
        policy(
            2,
            {"schema": "*", "relation": "pay"},
            deny_policy_items=make_view_policy_items("ann"),
        ),
        policy(
            3,
            {"schema": "*", "relation": "*", "field": "*"},
            deny_policy_items=make_view_policy_items("bob"),
        ),
    ]
    relations = [{"schema": "sales", "relation": name} for name in ("orders", "pay")]
    access_df = access.effective_access(*make_access_tables(spark, policies, relations))
    assert_rows_equal(
        access_df.select("resource_id", "user_name", "verdict", "is_contested"),
        [(0, "ann", "allowed", False), (1, "ann", "denied", True)]
        + [(0, "bob", "denied", True), (1, "bob", "denied", True)],
    )


@pytest.mark.parametrize("n_ahead, copies", [(0, 1), (coverage._FILED_TOGETHER - 2, 2)])
def test_resource_is_not_replicated_to_join_first_policies_of_its_site(
    spark, n_ahead, copies
):
    paths = ["/a", "/other", "/a/b/c/d"]
    policies = [None] * n_ahead + [
        policy(i, {"path": path}, policy_items=make_view_policy_items(path))
        for i, path in enumerate(paths)
    ]
    with patch.object(coverage, "salted_join", wraps=coverage.salted_join) as join_spy:
        impact_df = access.removal_impact(
            *make_access_tables(spark, policies, [{"path": "/a/b/c/d"}])
        )
    assert_rows_equal(
        impact_df.select("policy_id", "status"),
        [(0, "needed"), (1, "unused"), (2, "needed")],
    )
    assert join_spy.call_args.args[0].count() == copies


def test_removal_impact_handles_nulls_and_duplicates_without_shuffling_full_exports_or_profile_hashes(
    spark,
):
    policies = [
        policy(
            1,
            {"path": "/a"},
            policy_items=make_view_policy_items(
                "ann", None, groups=["team", "team", None]
            ),
        ),
        policy(1, {"path": "/"}, policy_items=make_view_policy_items("ann")),
        None,
        policy(None, {"path": "/a"}, policy_items=make_view_policy_items("bob")),
        policy(
            2, {"path": "/a"}, policy_items=make_view_policy_items("dee"), service=None
        ),
        policy(
            3,
            {"path": "/a"},
            policy_items=make_view_policy_items("dee"),
            is_enabled=None,
        ),
        policy(4, {"schema": "%"}, policy_items=make_view_policy_items("dee")),
        policy(5, {}, policy_items=make_view_policy_items("dee")),
    ]
    members = [("site", "team", user) for user in ("bob", "cy", "cy", None)] + [
        ("site", None, "eve")
    ]
    impact_df = access.removal_impact(
        *make_access_tables(
            spark, policies, [{"path": "/a"}] * 2 + [{"path": None}, {}], members
        )
    )
    plan = get_physical_plan(impact_df)
    assert_rows_equal(
        impact_df.drop("site"),
        [(1, 2, 4, 0, 2, "needed"), (3, 0, 0, 0, 0, "disabled")]
        + [(i, 0, 0, 0, 0, "unused") for i in (2, 4, 5)],
    )
    assert plan.count("Window [") == 1 and "profile#" not in plan


def drop_nulls(values):
    return [value for value in values or [] if value is not None]


def covers(entry, resource) -> bool:
    def matches_selector(selector):
        names = drop_nulls(
            p["name"]
            for p in drop_nulls(resource["parts"])
            if p["kind"] == selector["kind"] is not None
        )
        patterns, excludes = drop_nulls(selector["patterns"]), bool(
            selector["is_excludes"]
        )
        if selector["is_recursive"]:
            patterns = [
                pattern.rstrip("/") + suffix
                for pattern in patterns
                for suffix in ("", "/*")
            ]
        if not names:
            return "*" in patterns and not excludes
        regexes = [re.escape(pattern).replace(r"\*", ".*") for pattern in patterns]
        return (
            any(re.fullmatch(regex, names[0], re.DOTALL) for regex in regexes)
            != excludes
        )

    return bool(drop_nulls(entry["resources"])) and all(
        map(matches_selector, drop_nulls(entry["resources"]))
    )


def expected_access_decisions(matching_policies, members) -> dict:
    def expand_permissions(entry, items_field):
        return {
            (user, grant["access_type"])
            for item in drop_nulls(entry[items_field])
            for grant in drop_nulls(item["accesses"])
            if grant["is_allowed"] and grant["access_type"] is not None
            for users in [
                item["users"],
                *(
                    members[entry["site"], group]
                    for group in drop_nulls(item["user_groups"])
                ),
            ]
            for user in drop_nulls(users)
        }

    effects_by_permission = defaultdict(list)
    effect_fields = [
        ("policy_items", "allow_exceptions"),
        ("deny_policy_items", "deny_exceptions"),
    ]
    for entry, (is_deny, (items_field, exceptions_field)) in product(
        matching_policies, enumerate(effect_fields)
    ):
        for permission in expand_permissions(entry, items_field) - expand_permissions(
            entry, exceptions_field
        ):
            effects_by_permission[permission].append(
                (entry["policy_priority"] or 0, is_deny)
            )
    return {
        permission: "denied" if max(effects)[1] else "allowed"
        for permission, effects in effects_by_permission.items()
    }


def test_effective_access_and_removal_impact_match_brute_force(spark, data_dir):
    policies_by_service = defaultdict(list)
    members = defaultdict(list)
    impact = {}
    expected = []
    for entry in run_sql(
        data_dir, f"WITH {EXPORT_CTES} FROM listed WHERE is_current"
    ).to_pylist():
        impact[entry["site"], entry["policy_id"]] = ([], [], [])
        if entry["is_enabled"] and entry["service"] is not None:
            policies_by_service[entry["site"], entry["service"]].append(entry)
    for row in run_sql(data_dir, "FROM user_groups").to_pylist():
        members[row["site"], row["group_name"]].append(row["user_name"])

    def get_allowed_permissions(policies):
        return {
            permission
            for permission, verdict in expected_access_decisions(
                policies, members
            ).items()
            if verdict == "allowed"
        }

    for resource in run_sql(data_dir, "FROM service_resources").to_pylist():
        matching_policies = [
            entry
            for entry in policies_by_service[resource["site"], resource["service"]]
            if covers(entry, resource)
        ]
        expected += [
            (resource["resource_id"], *key, verdict)
            for key, verdict in expected_access_decisions(
                matching_policies, members
            ).items()
        ]
        for policy_id in {entry["policy_id"] for entry in matching_policies}:
            before = get_allowed_permissions(matching_policies)
            after = get_allowed_permissions(
                [
                    entry
                    for entry in matching_policies
                    if entry["policy_id"] != policy_id
                ]
            )
            for acc, new_items in zip(
                impact[resource["site"], policy_id],
                ([resource], before - after, after - before),
            ):
                acc += new_items

    access_df = queries.policy_effective_access(spark, data_dir).drop(
        "site", "service", "policy_id", "is_contested"
    )
    assert_rows_equal(access_df, expected)
    assert_rows_equal(
        queries.policy_removal_impact(spark, data_dir).drop("status"),
        [
            (
                site,
                policy_id,
                len(resources),
                len(lost),
                len(gained),
                len({user for user, _ in lost + gained}),
            )
            for (site, policy_id), (resources, lost, gained) in impact.items()
            if policy_id is not None
        ],
    )
