"""Parse policy exports from JSON files, with one document per file in ``body``.

Each job parses only the fields it needs, using an explicit schema. A file that is truncated or is not
a JSON object never fails a job. It is skipped entirely, including any policies before the truncation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.functions.columns import size_or_zero
from tidymill.functions.text import matches_pattern
from tidymill.plans.shaping import prevent_filter_pushdown
from tidymill.policies.exports import ITEM_LISTS
from tidymill.sources.files import STRICT_JSON_OPTIONS, read_whole_files

_ITEM_MEMBERS = ("policyItems", "denyPolicyItems", "allowExceptions", "denyExceptions")

_ITEMS_SCHEMA = """array<struct<
    accesses: array<struct<type: string, isAllowed: boolean>>,
    users: array<string>, groups: array<string>, delegateAdmin: boolean>>"""

FULL_SCHEMA = f"""
    metaDataInfo struct<`Host name`: string>,
    policies array<struct<
        id: bigint, version: bigint, guid: string, service: string, name: string, description: string,
        policyType: bigint, policyPriority: bigint, isEnabled: boolean, isAuditEnabled: boolean,
        resources: map<string, struct<values: array<string>, isExcludes: boolean, isRecursive: boolean>>,
        policyItems: {_ITEMS_SCHEMA}, denyPolicyItems: {_ITEMS_SCHEMA}, allowExceptions: {_ITEMS_SCHEMA}, denyExceptions: {_ITEMS_SCHEMA}>>"""

USERS_SCHEMA = "policies array<struct<service: string, policyItems: array<struct<users: array<string>>>>>"


def parse(files_df: DataFrame, schema: str, *keep_cols: Column | str) -> DataFrame:
    """Return ``keep_cols`` and the parsed ``document``, which is null unless the body is one complete JSON object."""
    parsed = F.from_json(
        "body",
        f"{schema}, _unread string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unread"},
    )
    document = F.col("document")
    return prevent_filter_pushdown(
        files_df.select(*keep_cols, parsed.alias("document"))
    ).withColumn("document", F.when(document["_unread"].isNull(), document))


def named_users(documents_df: DataFrame) -> DataFrame:
    """Return the distinct (``service``, ``users``) pairs from the policy items, including nulls.

    This lists referenced users, not effective access: flags, groups, deny items and exceptions are ignored.
    """
    policies_df = documents_df.select(F.inline("policies"))
    # Explode twice, because flatten would return null if any item's user list were null.
    user_lists_df = policies_df.select(
        "service", F.explode("policyItems.users").alias("users")
    )
    return user_lists_df.select("service", F.explode("users").alias("users")).distinct()


def service_users(files_df: DataFrame) -> DataFrame:
    """Return :func:`named_users` for all valid files."""
    return named_users(parse(files_df, USERS_SCHEMA).select("document.policies"))


def service_users_in_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return :func:`service_users` for all JSON files under ``input_dir``."""
    return service_users(read_whole_files(spark, input_dir))


def _with_status(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    parsed_df = parse(
        files_df,
        "policies array<struct<service: string>>",
        *keep_cols,
        matches_pattern("body", "").alias("is_blank"),
    )
    document = F.col("document")
    n_policies = size_or_zero(F.col("document.policies"))
    status = (
        F.when(F.coalesce("is_blank", F.lit(True)), "empty")
        .when(document.isNull(), "malformed")
        .when(n_policies == 0, "no_policies")
        .otherwise("ok")
    )
    return parsed_df.select(
        *keep_cols,
        status.alias("status"),
        F.when(document.isNotNull(), n_policies).alias("n_policies"),
    )


def audit(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Return each file's ``status`` (``empty``, ``malformed``, ``no_policies`` or ``ok``) and policy count.

    All results are written to a new ``output_dir`` in a single pass. The ``quarantined=true`` partition
    holds the invalid files with their names and raw text.
    """
    is_invalid = F.col("status").isin("empty", "malformed")
    audit_df = _with_status(files_df, "file_id", "file_name", "body").withColumns(
        {"body": F.when(is_invalid, F.col("body")), "quarantined": is_invalid}
    )
    audit_df.write.partitionBy("quarantined").parquet(output_dir)
    return (
        files_df.sparkSession.read.schema(audit_df.schema)
        .parquet(output_dir)
        .select("file_id", "status", "n_policies")
    )


def catalog(files_df: DataFrame) -> DataFrame:
    """Flatten all valid files to one row per policy."""
    documents_df = parse(files_df, FULL_SCHEMA, "file_id").select(
        "file_id",
        F.col("document.metaDataInfo.`Host name`").alias("host"),
        "document.policies",
    )
    policy = F.col("policy")
    return (
        documents_df.select(
            "file_id", "host", F.posexplode("policies").alias("position", "policy")
        )
        .filter(policy.isNotNull())
        .select(
            "file_id",
            (F.col("position") + 1).alias("policy_no"),
            "host",
            policy["id"].alias("policy_id"),
            policy["version"].alias("policy_version"),
            policy["service"].alias("service"),
            policy["name"].alias("policy_name"),
            policy["description"].alias("description"),
            policy["isEnabled"].alias("is_enabled"),
            F.concat_ws(",", F.sort_array(F.map_keys(policy["resources"]))).alias(
                "resource_kinds"
            ),
            size_or_zero(policy["policyItems"]).alias("n_items"),
        )
    )


def write_catalog(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write :func:`catalog` as a new Parquet table, and return that table."""
    catalog_df = catalog(files_df)
    catalog_df.write.parquet(output_dir)
    return files_df.sparkSession.read.schema(catalog_df.schema).parquet(output_dir)


def as_exports(files_df: DataFrame) -> DataFrame:
    """Convert valid files to ``policy_exports`` rows. A file with no host name is treated as a separate site."""

    def rename_fields(struct: Column, **field_mapping: str) -> list[Column]:
        return [
            struct[source_field].alias(name)
            for name, source_field in field_mapping.items()
        ]

    def convert_item(source: Column) -> list[Column]:
        accesses = _transform_structs(
            source["accesses"],
            lambda access: rename_fields(
                access, access_type="type", is_allowed="isAllowed"
            ),
        )
        principal_fields = rename_fields(
            source, users="users", user_groups="groups", delegate_admin="delegateAdmin"
        )
        return [accesses.alias("accesses"), *principal_fields]

    def convert_resource(entry: Column) -> list[Column]:
        scope_fields = rename_fields(
            entry["value"],
            patterns="values",
            is_excludes="isExcludes",
            is_recursive="isRecursive",
        )
        return [entry["key"].alias("kind"), *scope_fields]

    def convert_policy(source: Column) -> list[Column]:
        return [
            *rename_fields(
                source,
                policy_id="id",
                policy_version="version",
                service="service",
                policy_name="name",
            ),
            *rename_fields(source, policy_priority="policyPriority"),
            *rename_fields(
                source, is_enabled="isEnabled", is_audit_enabled="isAuditEnabled"
            ),
            _transform_structs(
                F.map_entries(source["resources"]), convert_resource
            ).alias("resources"),
            *(
                _transform_structs(source[source_field], convert_item).alias(name)
                for name, source_field in zip(ITEM_LISTS, _ITEM_MEMBERS)
            ),
        ]

    document = F.col("document")
    site = F.coalesce(
        document["metaDataInfo"]["Host name"], F.concat(F.lit("file "), "file_id")
    )
    valid_df = parse(files_df, FULL_SCHEMA, "file_id", "received_at").filter(
        document.isNotNull()
    )
    exports_df = valid_df.select(
        "file_id",
        site,
        "received_at",
        _transform_structs(document["policies"], convert_policy),
    )
    return exports_df.toDF("export_id", "site", "exported_at", "policies")


def _transform_structs(
    structs: Column, build_fields: Callable[[Column], list[Column]]
) -> Column:
    """Rebuild each struct in an array using ``build_fields``, preserving null elements."""
    return F.transform(
        structs,
        lambda struct: F.when(struct.isNotNull(), F.struct(*build_fields(struct))),
    )
