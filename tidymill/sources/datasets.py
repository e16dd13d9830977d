"""Job input tables, each stored in a data directory as a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

_ITEMS_SCHEMA = """array<struct<
    accesses: array<struct<access_type: string, is_allowed: boolean>>,
    users: array<string>, user_groups: array<string>, delegate_admin: boolean>>"""

_FILES_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, body string"
)

# The survey tables are omitted because their schemas depend on the questionnaire.
SCHEMAS = {
    "ledger_rows": """
        record_id bigint, exported_at timestamp_ntz, segment string, country string, product string,
        units_sold string, net_sales string, cogs string, profit string, sale_date string,
        month_number string, sale_year string, remark string""",
    "ledger_files": _FILES_SCHEMA,
    "policy_files": _FILES_SCHEMA,
    "policy_exports": f"""
        export_id bigint, site string, exported_at timestamp_ntz,
        policies array<struct<
            policy_id: bigint, policy_version: bigint, service: string, policy_name: string,
            policy_priority: bigint, is_enabled: boolean, is_audit_enabled: boolean,
            resources: array<struct<
                kind: string, patterns: array<string>, is_excludes: boolean, is_recursive: boolean>>,
            policy_items: {_ITEMS_SCHEMA}, deny_policy_items: {_ITEMS_SCHEMA},
            allow_exceptions: {_ITEMS_SCHEMA}, deny_exceptions: {_ITEMS_SCHEMA}>>""",
    "user_groups": "membership_id bigint, site string, group_name string, user_name string",
    "service_resources": """
        resource_id bigint, site string, service string, parts array<struct<kind: string, name: string>>""",
    "text_lines": "line_id bigint, file_id bigint, written_at timestamp_ntz, line_text string",
    "documents": "doc_id bigint, text string, lang string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def load(
    spark: SparkSession, data_dir: str, name: str, fields: Iterable[str] | None = None
) -> DataFrame:
    """Read a table, or only its ``fields``, given as dotted paths.

    Spark prunes top-level columns automatically, but reads an exploded array of structs in full once
    two of its fields are used. Passing ``fields`` prunes the read schema so the others are not scanned.
    """
    path = table_path(data_dir, name)
    df = (
        spark.read.schema(SCHEMAS[name]).parquet(path)
        if name in SCHEMAS
        else spark.read.parquet(path)
    )
    if fields is None:
        return df
    return spark.read.schema(
        _prune_schema(df.schema, [field.split(".") for field in fields])
    ).parquet(path)


def split_at(
    df: DataFrame, time_column: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before ``cutoff`` and those at or after it. ``time_column`` must not contain nulls."""
    return df.filter(df[time_column] < cutoff), df.filter(df[time_column] >= cutoff)


def _prune_schema(data_type: DataType, paths: list[list[str]]) -> DataType:
    if [] in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, paths))
    names = dict.fromkeys(path[0] for path in paths)
    return StructType(
        [
            StructField(
                name,
                _prune_schema(
                    data_type[name].dataType, [p[1:] for p in paths if p[0] == name]
                ),
            )
            for name in names
        ]
    )
