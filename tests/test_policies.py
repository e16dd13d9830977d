"""Tests for policy jobs without reference SQL, checked against plain Python. All users and policies are synthetic."""

import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_rows_equal,
    find_connected_components,
    run_sql,
    stopping_before_publish,
    to_sorted_tuples,
)
from tidymill.plans.shaping import constant_frame
from tidymill.policies import documents, exports, queries
from tidymill.policies.duckdb_sql import EXPORT_CTES
from tidymill.policies.history import PolicyStore
from tidymill.policies.roles import proposed_roles, rewritten_items
from tidymill.sources.datasets import SCHEMAS, load


def select(data_dir, statement):
    return run_sql(data_dir, f"WITH {EXPORT_CTES} {statement}")


def drop_nulls(values):
    return [value for value in values or [] if value is not None]


def test_directory_read_skips_malformed_files(spark, tmp_path):
    items = [{"users": ["u1", "u2"]}, {"groups": ["g"]}, {"users": ["u1"]}]
    document = {
        "policies": [
            {
                "service": "lake",
                "policyItems": items,
                "denyPolicyItems": [{"users": ["u3"]}],
            },
            {"service": "bare"},
        ]
    }
    (tmp_path / "whole.json").write_text(json.dumps(document, indent=2))
    # Deliberately truncated JSON.
    (tmp_path / "cut.json").write_text(
        json.dumps(document).replace("lake", "lost")[:-1]
    )
    assert_rows_equal(
        documents.service_users_in_folder(spark, str(tmp_path)),
        [("lake", "u1"), ("lake", "u2")],
    )


def test_malformed_files_are_quarantined_with_raw_content(spark, awkward_dir, tmp_path):
    files_df = load(spark, awkward_dir, "policy_files")
    malformed_df = documents.audit(files_df, f"{tmp_path}/audit").filter(
        "n_policies IS NULL"
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/audit/quarantined=true").select(
        "file_id", "file_name", "body"
    )
    assert_rows_equal(
        quarantined_df,
        to_sorted_tuples(
            files_df.join(malformed_df, "file_id").select(quarantined_df.columns)
        ),
    )


def test_exports_round_trip_through_json(spark, awkward_dir):
    def serialize_item(item):
        accesses = item["accesses"] and [
            a and {"type": a["access_type"], "isAllowed": a["is_allowed"]}
            for a in item["accesses"]
        ]
        return {
            "accesses": accesses,
            "users": item["users"],
            "groups": item["user_groups"],
            "delegateAdmin": item["delegate_admin"],
        }

    def serialize_policy(policy):
        # Deduplicate resources by kind, since each kind becomes a JSON object key.
        policy["resources"] = list(
            {
                r["kind"]: r for r in drop_nulls(policy["resources"]) if r["kind"]
            }.values()
        )
        resources_by_kind = {
            r["kind"]: dict(
                zip(["values", "isExcludes", "isRecursive"], list(r.values())[1:])
            )
            for r in policy["resources"]
        }
        item_lists = [
            policy[name] and [i and serialize_item(i) for i in policy[name]]
            for name in exports.ITEM_LISTS
        ]
        field_names = (
            "id version service name policyPriority isEnabled isAuditEnabled resources"
        )
        field_names += " policyItems denyPolicyItems allowExceptions denyExceptions"
        return dict(
            zip(
                field_names.split(),
                [*list(policy.values())[:7], resources_by_kind, *item_lists],
                strict=True,
            )
        )

    export_rows = to_sorted_tuples(run_sql(awkward_dir, "FROM policy_exports"))
    file_rows = []
    for export_id, site, exported_at, policies in export_rows:
        document = {
            "metaDataInfo": {"Host name": site},
            "policies": policies and [p and serialize_policy(p) for p in policies],
        }
        file_rows.append((export_id, "name", exported_at, json.dumps(document)))
    parsed_df = documents.as_exports(
        constant_frame(spark, file_rows, SCHEMAS["policy_files"])
    )
    assert parsed_df.dtypes == load(spark, awkward_dir, "policy_exports").dtypes
    assert_rows_equal(parsed_df, export_rows)


def test_policy_store_upserts_are_order_independent(spark, awkward_dir, tmp_path):
    history_df = load(spark, awkward_dir, "policy_exports")
    old_df, middle_df, new_df = (
        history_df.filter(F.month("exported_at").between(*month_range))
        for month_range in [(1, 3), (4, 7), (7, 12)]
    )
    PolicyStore(spark, str(tmp_path)).upsert(middle_df)
    with stopping_before_publish(), pytest.raises(Stopped):
        PolicyStore(spark, str(tmp_path)).upsert(new_df)
    for batch_df in (new_df, old_df, middle_df):
        PolicyStore(spark, str(tmp_path)).upsert(batch_df)
    expected_sql = """
        SELECT DISTINCT ON (site, policy_id) site, policy_id, export_id, service, NOT is_current FROM listed
        WHERE policy_id IS NOT NULL ORDER BY step DESC, policy_version DESC NULLS LAST, policy_no DESC"""
    stored_df = PolicyStore(spark, str(tmp_path)).read()
    assert_rows_equal(
        stored_df.select("site", "policy_id", "export_id", "service", "is_deleted"),
        to_sorted_tuples(select(awkward_dir, expected_sql)),
    )


@pytest.mark.parametrize("limits", ["monkeypatch", "small_limits"])
def test_access_components(spark, data_dir, request, limits):
    request.getfixturevalue(limits)
    edges = to_sorted_tuples(
        select(data_dir, "SELECT user_name, service FROM pairs WHERE is_current")
    )
    expected = []
    for component in find_connected_components(
        (("user", user), ("service", service)) for user, service in edges
    ):
        services = [name for node_type, name in component if node_type == "service"]
        expected += [
            (*node, min(services), len(component) - len(services), len(services))
            for node in component
        ]
    assert_rows_equal(queries.policy_access_components(spark, data_dir), expected)


def test_roles_preserve_access_and_each_reduces_name_count(spark, data_dir):
    roles = {
        (row.site, row.role): row
        for row in queries.policy_role_mining(spark, data_dir).collect()
    }
    migrated_rows = queries.policy_role_migration(spark, data_dir).collect()
    original_rows = to_sorted_tuples(
        select(
            data_dir,
            "SELECT site, policy_no, policy_items FROM listed WHERE is_current",
        )
    )
    effective_users = {
        (row.site, row.policy_no, row.item_no): sorted(
            row.users
            + [user for role in row.roles for user in roles[row.site, role].members]
        )
        for row in migrated_rows
    }
    assert effective_users == {
        (site, policy_no, item_no): sorted(set(drop_nulls(item["users"])))
        for site, policy_no, items in original_rows
        for item_no, item in enumerate(items or [], 1)
        if item and drop_nulls(item["users"])
    }
    assert Counter((row.site, role) for row in migrated_rows for role in row.roles) == {
        key: row.n_items for key, row in roles.items()
    }
    assert all(role.names_saved > 0 for role in roles.values())


def test_very_large_user_set_becomes_a_role(spark):
    users = [f"user {i}" for i in range(50_000)]
    policies = [
        {
            "policy_items": [
                {"users": users},
                {"users": [*users, "guest"]},
                {"users": users[:2]},
            ]
        }
    ]
    export_df = constant_frame(
        spark, [(1, "site", datetime(2023, 1, 1), policies)], SCHEMAS["policy_exports"]
    )
    assert_rows_equal(
        proposed_roles(export_df).select(F.size("members"), "n_items"), [(50_000, 2)]
    )


def test_policy_item_gets_one_role_per_user_set(spark):
    user_sets = [[f"{prefix}{i}" for i in range(5)] for prefix in "abcde"]
    users_per_item = [
        *user_sets,
        *user_sets,
        [user for user_set in user_sets for user in user_set],
    ]
    policies = [{"policy_items": [{"users": users} for users in users_per_item]}]
    export_df = constant_frame(
        spark, [(1, "site", datetime(2023, 1, 1), policies)], SCHEMAS["policy_exports"]
    )
    assert_rows_equal(
        rewritten_items(export_df)
        .filter("item_no = 11")
        .select(F.size("roles"), "users"),
        [(5, [])],
    )


def test_user_set_occurring_only_as_a_subset_becomes_a_role(spark):
    shared_users = [f"member {i}" for i in range(10)]
    policies = [
        {"policy_items": [{"users": [*shared_users, f"guest {i}"]} for i in range(20)]}
    ]
    export_df = constant_frame(
        spark, [(1, "site", datetime(2023, 1, 1), policies)], SCHEMAS["policy_exports"]
    )
    assert_rows_equal(
        proposed_roles(export_df).select("members", "n_items"), [(shared_users, 20)]
    )


def test_few_roles_cover_most_user_assignments(spark, sample_dir):
    n_assignments, n_users = to_sorted_tuples(
        select(
            sample_dir,
            "SELECT count(*), count(DISTINCT user_name) FROM named WHERE is_current",
        )
    )[0]
    roles = queries.policy_role_mining(spark, sample_dir).collect()
    assert len(roles) < n_users / 3
    assert sum(len(role.members) * role.n_items for role in roles) > 0.8 * n_assignments
