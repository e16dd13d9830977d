"""Change tracking for policies across consecutive exports of a site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.operators.merging import MergeOnReadLog
from tidymill.operators.ordering import running_totals
from tidymill.operators.ranking import latest_per_key
from tidymill.plans.scratch import materialize
from tidymill.policies.exports import EXPORT_ORDER, extract_service_user_pairs, policies
from tidymill.sources.snapshots import TransactionId

_PAIR_KEY = ("site", "service", "user_name")


def _transitions(exports: DataFrame) -> DataFrame:
    """Return each ``step`` in a site's exports at which a service-user pair is added (``is_added``) or removed.

    Each export emits an add event for its pairs at its own step and a remove event at the next, so a
    pair with only one event type at a step has changed. This avoids collecting a site's history in one
    task. A pair that is still active ends at the step after the last export, with null export columns.
    """
    export_dates = exports.select("site", *EXPORT_ORDER)
    timeline = materialize(
        running_totals(export_dates, ["site"], EXPORT_ORDER, {"step": F.lit(1)})
    )
    pairs = extract_service_user_pairs(
        exports.select("export_id", "policies").join(timeline, "export_id"),
        "site",
        "step",
    )
    events = pairs.select(
        *_PAIR_KEY,
        F.posexplode(F.array("step", F.col("step") + 1)).alias("is_against", "step"),
    )
    return (
        events.groupBy(*_PAIR_KEY, "step")
        .agg(F.min("is_against").alias("lowest"), F.max("is_against").alias("highest"))
        .filter(F.col("lowest") == F.col("highest"))
        .join(timeline, ["site", "step"], "left")
        .select(
            *_PAIR_KEY, "step", *EXPORT_ORDER, (F.col("highest") == 0).alias("is_added")
        )
    )


def access_changes(exports: DataFrame) -> DataFrame:
    """Return the users ``added`` to or ``removed`` from a service in each export after a site's first."""
    change_type = F.when(F.col("is_added"), "added").otherwise("removed")
    changes = _transitions(exports).filter(
        (F.col("step") > 1) & F.col("export_id").isNotNull()
    )
    return changes.select(
        "site", "export_id", "service", "user_name", change_type.alias("change")
    )


def access_history(exports: DataFrame) -> DataFrame:
    """Return one validity period (SCD Type 2) per run of a site's consecutive exports listing a user on a service."""
    is_added = F.col("is_added")
    numbered_transitions = running_totals(
        _transitions(exports), _PAIR_KEY, ["step"], {"run": is_added.cast("int")}
    )
    periods = numbered_transitions.groupBy(*_PAIR_KEY, "run").agg(
        F.max(F.when(is_added, F.col("export_id"))).alias("first_export_id"),
        F.max(F.when(is_added, F.col("exported_at"))).alias("valid_from"),
        F.max(F.when(~is_added, F.col("exported_at"))).alias("valid_to"),
        (F.max("step") - F.min("step")).alias("n_exports"),
    )
    return periods.drop("run")


class PolicyStore:
    """The latest state of every exported policy, soft-deleted (``is_deleted``) once its site stops listing it.

    The table also holds a marker row with a null policy id for each site's latest export. The marker lets
    an empty export delete all of the site's policies, and stops a late-arriving export from restoring any.
    The table is merge-on-read: each batch appends only its own latest states, which are deduplicated on read.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._log = MergeOnReadLog(spark, location, _latest_states)

    def upsert(self, exports: DataFrame) -> None:
        """Upsert a batch of exports. Replaying a batch or applying batches out of order gives the same result."""
        n_exports, checksum = exports.agg(
            F.count("*"), F.sum(F.xxhash64("export_id").cast("decimal(38,0)"))
        ).first()
        policy_rows = policies(exports, "site", *EXPORT_ORDER).filter(
            F.col("policy_id").isNotNull()
        )
        rows = policy_rows.unionByName(
            exports.select("site", *EXPORT_ORDER), allowMissingColumns=True
        )
        self._log.add(
            _latest_states(rows),
            TransactionId(f"{n_exports} exports, checksum {checksum}"),
        )

    def read(self) -> DataFrame:
        states = self._log.read()
        is_policy = F.col("policy_id").isNotNull()
        latest_exports = states.filter(~is_policy).select(
            "export_id", F.lit(False).alias("is_deleted")
        )
        flagged_policies = states.filter(is_policy).join(
            latest_exports, "export_id", "left"
        )
        return flagged_policies.fillna({"is_deleted": True}).drop("policy_no")


def _latest_states(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows, ["site", "policy_id"], [*EXPORT_ORDER, "policy_version", "policy_no"]
    )
