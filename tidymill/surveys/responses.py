"""Response-level operations that need no mapping sheet: packing, tag parsing, quality flags and upserts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.functions.columns import is_true, quoted, string_array
from tidymill.functions.numbers import number
from tidymill.functions.text import label
from tidymill.operators.merging import upsert_latest
from tidymill.operators.reshape import split_to_columns, split_to_rows, tagged_values
from tidymill.sources.snapshots import SnapshotTable
from tidymill.surveys.questionnaire import answer_columns
from tidymill.surveys.ratings import rating_of


def non_null_answers(responses: DataFrame) -> Column:
    """Return an array column of each row's non-null answers."""
    return F.array_compact(string_array(answer_columns(responses)))


def pack_answers(responses: DataFrame) -> DataFrame:
    """Pack each response's non-null answers into a ``code:answer,code:answer`` string, in column order, unescaped."""
    tagged = F.array_compact(tagged_values(answer_columns(responses)))
    return responses.select("row_id", "response_id", tagged.alias("tagged")).select(
        "row_id",
        "response_id",
        F.array_join("tagged", ",").alias("packed"),
        F.size("tagged").alias("n_answers"),
    )


def explode_tags(responses: DataFrame) -> DataFrame:
    """Explode each response's comma-separated panel tags into one row per tag."""
    return split_to_rows(responses.select("row_id", "panel_tags"), "panel_tags", ",")


def split_tags(responses: DataFrame) -> DataFrame:
    """Apply :func:`explode_tags` and split each ``name:value`` tag into two columns."""
    return split_to_columns(
        explode_tags(responses), "piece", ":", ["tag_name", "tag_value"]
    )


def flag_low_quality_responses(
    responses: DataFrame, min_flat_scores: int = 17
) -> DataFrame:
    """Flag straight-lining (``is_flat``: identical ratings) and speeding (``is_rushed``: under a second per answer)."""
    answers_df = responses.select(
        "row_id", "duration_seconds", non_null_answers(responses).alias("answers")
    )
    scores_df = answers_df.withColumn(
        "scores", F.array_remove(F.transform("answers", rating_of), 0)
    )
    return scores_df.select(
        "row_id",
        F.size("answers").alias("n_answers"),
        F.size("scores").alias("n_scores"),
        (
            (F.size("scores") >= min_flat_scores)
            & (F.size(F.array_distinct("scores")) == 1)
        ).alias("is_flat"),
        is_true(number("duration_seconds") < F.size("answers")).alias("is_rushed"),
    )


class ResponseStore:
    """Stores the latest version of every response, with all its columns, and quarantines rows without an ID.

    The table is partitioned by export quarter. Responses are re-exported soon after their
    first version, so a batch rewrites only recent partitions. The quarantine is a partition
    of the same table, so each batch takes one pass over its wide rows and one atomic commit.

    Spark copies a row field by field in every join, projection and write, but copies a struct as one block.
    The source columns are therefore nested in a ``response`` struct, each still stored as a separate Parquet
    column. Only the few columns needed for merges and the overview are kept at the top level.
    """

    _QUARANTINE = "quarantine"

    def __init__(self, spark: SparkSession, location: str):
        self._table = SnapshotTable(spark, location, ["shelf"])

    def upsert(self, batch: DataFrame) -> None:
        """Upsert a batch of exported rows. Replays are idempotent, and older versions never overwrite newer ones."""
        response_id = label("response_id")
        quarter = F.concat_ws("-Q", F.year("exported_at"), F.quarter("exported_at"))
        partition = F.when(response_id.isNull(), self._QUARANTINE).otherwise(quarter)
        updates = batch.withColumns({"response_id": response_id, "shelf": partition})
        updates = _to_storage_format(updates) if self._is_nested() else updates
        # Key rows without a response ID by row_id so they are not deduplicated against each other.
        merge_key = F.struct(
            "response_id", F.when(F.isnull("response_id"), F.col("row_id"))
        )
        upsert_latest(
            self._table, updates, merge_key, time="exported_at", row_id="row_id"
        )

    def latest(self) -> DataFrame:
        """Return the latest record for each response ID."""
        return self._flat(self._table.read().filter(F.col("shelf") != self._QUARANTINE))

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for having no response ID."""
        return self._flat(self._table.read().filter(F.col("shelf") == self._QUARANTINE))

    def overview(self) -> DataFrame:
        """Return the row ID, end date and answer count of each response's latest version."""
        latest = self._table.read().filter(F.col("shelf") != self._QUARANTINE)
        latest = latest if self._is_nested() else _to_storage_format(latest)
        return latest.select("response_id", "row_id", "response.end_date", "n_answers")

    def _is_nested(self) -> bool:
        """Return whether the table uses the nested schema. Tables created with a flat schema stay flat."""
        return not self._table.version or dict(self._table.read(()).dtypes).get(
            "response", ""
        ).startswith("struct")

    def _flat(self, stored_df: DataFrame) -> DataFrame:
        return (
            stored_df.select("response.*")
            if self._is_nested()
            else stored_df.drop("shelf")
        )


def _to_storage_format(df: DataFrame) -> DataFrame:
    """Convert responses with a ``shelf`` partition column to the nested schema used by :class:`ResponseStore`."""
    responses = df.drop("shelf")
    response_struct = F.expr(
        f"struct({', '.join(map(quoted, responses.columns))})"
    ).alias("response")
    n_answers = F.size(non_null_answers(responses)).alias("n_answers")
    return df.select(
        "row_id", "exported_at", "response_id", n_answers, response_struct, "shelf"
    )
