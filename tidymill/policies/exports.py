"""Flatten nested policy export rows. Each export is a full snapshot of its site.

Any nested field may be null. Null arrays are treated as empty and null structs as missing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.operators.ranking import latest_per_key
from tidymill.sources.datasets import load

ITEM_LISTS = (
    "policy_items",
    "deny_policy_items",
    "allow_exceptions",
    "deny_exceptions",
)
EXPORT_ORDER = ("exported_at", "export_id")

# The policy fields required by :func:`extract_service_user_pairs`.
PAIR_FIELDS = ("service", "policy_items.users")


def load_exports(spark: SparkSession, data_dir: str, *policy_fields: str) -> DataFrame:
    """Load the exports from ``data_dir``, reading only the given fields of each policy."""
    fields = [f"policies.{field}" for field in policy_fields]
    return load(spark, data_dir, "policy_exports", ["site", *EXPORT_ORDER, *fields])


def current(exports_df: DataFrame) -> DataFrame:
    """Return the latest export per site. The result has one row per site, so grouping by site needs no new shuffle."""
    return latest_per_key(exports_df, ["site"], EXPORT_ORDER)


def policies(exports_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode exports to one row per policy, with ``keep_cols``, a 1-based ``policy_no`` and the policy fields."""
    return (
        exports_df.select(
            *keep_cols, F.posexplode("policies").alias("policy_no", "policy")
        )
        .filter(F.col("policy").isNotNull())
        .select(*keep_cols, (F.col("policy_no") + 1).alias("policy_no"), "policy.*")
    )


def enabled_policies(exports_df: DataFrame) -> DataFrame:
    """Return the enabled policies with a non-null service from each site's latest export."""
    return policies(current(exports_df), "site").filter(
        F.col("is_enabled") & F.col("service").isNotNull()
    )


def items(policies_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode all four item lists in a single pass, returning ``keep_cols``, ``list_name`` and the item fields."""
    item_lists = F.array(
        *(
            F.struct(F.lit(name).alias("list_name"), F.col(name).alias("items"))
            for name in ITEM_LISTS
        )
    )
    return policies_df.select(*keep_cols, F.inline(item_lists)).select(
        *keep_cols, "list_name", F.inline("items")
    )


def explode_user_mentions(policies_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per user entry in ``policy_items``, with ``keep_cols``, other item fields and ``user_name``."""
    allow_items_df = policies_df.select(*keep_cols, F.inline("policy_items"))
    return allow_items_df.withColumn("user_name", F.explode("users")).drop("users")


def extract_service_user_pairs(exports_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and each (``service``, ``user_name``) pair where neither is null, keeping duplicates."""
    pair_cols = ["service", "user_name"]
    return (
        explode_user_mentions(policies(exports_df, *keep_cols), *keep_cols, "service")
        .select(*keep_cols, *pair_cols)
        .dropna(subset=pair_cols)
    )
