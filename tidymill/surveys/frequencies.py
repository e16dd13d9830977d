"""Monthly answer frequencies for each survey question."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymill.functions.columns import string_array_literal, string_array
from tidymill.functions.dates import parse_month_prefix, format_month
from tidymill.functions.text import label
from tidymill.operators.joins import lookup_join
from tidymill.plans.scratch import materialize
from tidymill.sources.files import get_original_headers, read_csv
from tidymill.surveys.questionnaire import answer_columns, id_columns


def answer_frequencies(responses_df: DataFrame) -> DataFrame:
    """Count rows and respondents per ``survey_month``, ``question`` and ``answer``, with the share of non-null answers.

    Answers are normalized as labels, and null answers form a group with a null share. Most respondents have
    one row per month and are counted directly, so only the IDs of repeat respondents are shuffled.
    """
    (response_id, end_date), answer_cols = id_columns(responses_df), answer_columns(
        responses_df
    )
    # Use a struct so that the join key also matches when the month is null.
    join_key = F.struct(
        parse_month_prefix(end_date).alias("month"), label(response_id).alias("id")
    ).alias("visit")
    packed_df = materialize(
        responses_df.select(join_key, string_array(answer_cols).alias("answers"))
    )
    duplicates_df = (
        packed_df.filter(F.col("visit.id").isNotNull())
        .groupBy("visit")
        .count()
        .filter(F.col("count") > 1)
    )

    is_single = F.col("count").isNull() & F.col("visit.id").isNotNull()
    answers_df = lookup_join(packed_df, duplicates_df, ["visit"], "left").select(
        "visit.month",
        is_single.alias("is_single"),
        F.when(~is_single, F.col("visit.id")).alias("repeated_id"),
        F.posexplode("answers").alias("position", "value"),
    )
    counts_df = (
        answers_df.groupBy(
            "month", "position", label("value").alias("answer"), "repeated_id"
        )
        .agg(F.count("*").alias("n_rows"), F.count_if("is_single").alias("n_singles"))
        .groupBy("month", "position", "answer")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_singles") + F.count("repeated_id")).alias("n_respondents"),
        )
    )
    n_answered = F.when(F.col("answer").isNotNull(), F.col("n_rows"))
    headers = get_original_headers(responses_df)
    return counts_df.select(
        format_month("month").alias("survey_month"),
        string_array_literal(headers[name] for name in answer_cols)[
            F.col("position")
        ].alias("question"),
        "answer",
        "n_rows",
        "n_respondents",
        (
            n_answered / F.sum(n_answered).over(Window.partitionBy("month", "position"))
        ).alias("share"),
    )


def frequencies_from_csv(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Compute :func:`answer_frequencies` for a CSV export. Options set the dialect, such as a backslash ``escape``."""
    return answer_frequencies(read_csv(spark, path, **csv_options))
