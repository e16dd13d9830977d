"""Policy jobs, expressed as queries over a data directory.

The directory contains ``policy_files``, ``policy_exports``, group memberships in ``user_groups``, and
each service's resources in ``service_resources``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.plans.scratch import create_scratch_folder
from tidymill.policies import access, documents, history, review, roles
from tidymill.policies.exports import (
    ITEM_LISTS,
    PAIR_FIELDS,
    load_exports,
    explode_user_mentions,
    policies,
)
from tidymill.sources.datasets import load, split_at

_ADMIN_FIELDS = (*PAIR_FIELDS, "policy_items.delegate_admin")
_ACCESS_TABLES = ("policy_exports", "user_groups", "service_resources")


def _item_field_paths(*item_fields: str) -> list[str]:
    return [f"{list_name}.{field}" for list_name in ITEM_LISTS for field in item_fields]


# JSON files


def policy_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON file and quarantine the unreadable ones."""
    return documents.audit(
        load(spark, data_dir, "policy_files"),
        f"{create_scratch_folder(spark, 'audit')}/files",
    )


def policy_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the policies of all JSON files as a flat table, and return it."""
    output_dir = f"{create_scratch_folder(spark, 'catalog')}/policies"
    return documents.write_catalog(load(spark, data_dir, "policy_files"), output_dir)


def policy_exports_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readable JSON files into the ``policy_exports`` schema, so every review can also run on raw files."""
    return documents.as_exports(load(spark, data_dir, "policy_files"))


# Flattening all exports, including historical ones


def exported_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per policy per export."""
    return policies(
        load_exports(
            spark, data_dir, "policy_id", "policy_version", "service", "is_enabled"
        ),
        "export_id",
    )


def export_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's policy ids and services as two parallel arrays, in their original order."""
    return load_exports(spark, data_dir, "policy_id", "service").select(
        "export_id",
        F.col("policies.policy_id").alias("policy_ids"),
        F.col("policies.service").alias("services"),
    )


def user_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a user in an export's policy items."""
    return explode_user_mentions(
        policies(load_exports(spark, data_dir, *PAIR_FIELDS), "export_id"),
        "export_id",
        "service",
    )


def site_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct site-service pairs that have a policy in any export."""
    return (
        policies(load_exports(spark, data_dir, "service"), "site")
        .select("site", "service")
        .distinct()
    )


def policy_user_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-service pairs across all exports, including nulls."""
    return (
        user_mentions(spark, data_dir)
        .select(F.col("user_name").alias("users"), "service")
        .distinct()
    )


def policy_access_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users added to and removed from each service between consecutive exports."""
    return history.access_changes(load_exports(spark, data_dir, *PAIR_FIELDS))


def policy_access_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods during which each user was listed on each service."""
    return history.access_history(load_exports(spark, data_dir, *PAIR_FIELDS))


def policy_current_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01"
) -> DataFrame:
    """Store the policies exported before the cutoff, upsert the rest, and return each policy's latest state."""
    store = history.PolicyStore(spark, create_scratch_folder(spark, "policies"))
    for batch in split_at(
        load(spark, data_dir, "policy_exports"), "exported_at", cutoff
    ):
        store.upsert(batch)
    columns = [
        "site",
        "policy_id",
        "export_id",
        "policy_version",
        "service",
        "is_enabled",
        "is_deleted",
    ]
    return store.read().select(columns)


# Reviewing current policies


def policy_items_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the allow, deny and exception lists into one table, tagging each row with its source list."""
    fields = ["policy_id", "service", *_item_field_paths("users", "delegate_admin")]
    return review.tagged_items(load_exports(spark, data_dir, *fields))


def policy_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sites and services on which each user is currently listed."""
    return review.user_summary(load_exports(spark, data_dir, *_ADMIN_FIELDS))


def policy_access_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which access types are allowed, denied or both for each user and service."""
    fields = ["service", "is_enabled", *_item_field_paths("users", "accesses")]
    return access.access_conflicts(load_exports(spark, data_dir, *fields))


def policy_wildcard_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users listed in enabled policies that cover an entire service."""
    return review.wildcard_grants(
        load_exports(spark, data_dir, "is_enabled", "resources", *_ADMIN_FIELDS)
    )


def policy_path_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies with a path covered by a recursive path of another policy on the same service."""
    return review.path_overlaps(
        load_exports(spark, data_dir, "policy_id", "service", "is_enabled", "resources")
    )


def policy_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users listed on nearly the same services, as candidates for a shared group."""
    return review.similar_users(load_exports(spark, data_dir, *PAIR_FIELDS))


def policy_access_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users and services, showing the blast radius of a compromised account."""
    return review.access_components(load_exports(spark, data_dir, *PAIR_FIELDS))


def policy_effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's effective permissions on each resource under all current policies."""
    return access.effective_access(
        *(load(spark, data_dir, name) for name in _ACCESS_TABLES)
    )


def policy_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the access lost or gained by removing each current policy, to identify redundant policies."""
    return access.removal_impact(
        *(load(spark, data_dir, name) for name in _ACCESS_TABLES)
    )


def policy_role_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a small set of roles to replace most direct user grants without changing anyone's access."""
    return roles.proposed_roles(
        load_exports(spark, data_dir, "policy_id", *PAIR_FIELDS)
    )


def policy_role_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy item rewritten to use the proposed roles."""
    return roles.rewritten_items(
        load_exports(spark, data_dir, "policy_id", *PAIR_FIELDS)
    )
