"""Survey queries over a data directory containing ``survey_responses`` and ``survey_mapping``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.functions.columns import quoted
from tidymill.operators import reshape
from tidymill.operators.cleaning import fill_blanks
from tidymill.plans.scratch import create_scratch_folder
from tidymill.sources.datasets import load, split_at
from tidymill.surveys import (
    brand_models,
    long_form,
    respondent_models,
    responses,
    scores,
)
from tidymill.surveys.questionnaire import (
    RESPONSE_FIELDS,
    Questionnaire,
    answer_columns,
    validate_mapping,
    mapping_cells,
)
from tidymill.surveys.ratings import Ratings
from tidymill.surveys.weighting import compute_raking_weights

_TRAITS = ("market", "age_band", "preferred_brand")


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "survey_responses")


def _load_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "survey_mapping")


def _load_ratings(spark: SparkSession, data_dir: str) -> Ratings:
    return Ratings.of(_load_responses(spark, data_dir), _load_mapping(spark, data_dir))


def _answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        all_answers(spark, data_dir)
        .groupBy("question")
        .agg(F.count("value").alias("n_answers"))
    )


# Mapping sheet


def unpivot_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the mapping sheet, including blank cells, and validate each code against the response columns."""
    return validate_mapping(
        _load_mapping(spark, data_dir), _load_responses(spark, data_dir)
    )


def answers_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers per non-blank mapping cell; the count is null if the code has no matching column."""
    cells = mapping_cells(_load_mapping(spark, data_dir), drop_blanks=True)
    return cells.join(_answer_counts(spark, data_dir), "question", "left").select(
        *cells.columns, "n_answers"
    )


def answers_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answers per question and add brand and attribute labels, which are null for unmapped questions."""
    return long_form.with_labels(
        _answer_counts(spark, data_dir), _load_mapping(spark, data_dir)
    )


# Reshaping


def answer_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``row_id`` and the answer columns, excluding respondent metadata."""
    wide_df = _load_responses(spark, data_dir)
    return wide_df.selectExpr("row_id", *map(quoted, answer_columns(wide_df)))


def mapped_answer_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID columns and the answer columns referenced by the mapping sheet."""
    wide_df = _load_responses(spark, data_dir)
    return long_form.select_mapped_columns(
        wide_df, Questionnaire.resolve(_load_mapping(spark, data_dir), wide_df)
    )


def all_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per response and answer column, including null answers."""
    return long_form.answers(_load_responses(spark, data_dir), given_only=False)


def survey_answers_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-null answers with brand and attribute labels, which are null for unmapped questions."""
    labelled = long_form.with_labels(
        long_form.answers(_load_responses(spark, data_dir)),
        _load_mapping(spark, data_dir),
    )
    return labelled.select("row_id", "question", "brand", "attribute", "value")


def survey_pack_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each response's sparse answer columns into a single string of ``code:answer`` pairs."""
    return responses.pack_answers(_load_responses(spark, data_dir))


def panel_tag_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response's panel tags into one row per tag."""
    return responses.explode_tags(_load_responses(spark, data_dir))


def survey_split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per panel tag, with its name and value as columns."""
    return responses.split_tags(_load_responses(spark, data_dir))


def response_end_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each response's ``end_date`` into date and time strings without parsing them."""
    end_dates = _load_responses(spark, data_dir).select("row_id", "end_date")
    return reshape.split_to_columns(end_dates, "end_date", " ", ["end_day", "end_time"])


def filled_respondents(
    spark: SparkSession, data_dir: str, filler: str = "null"
) -> DataFrame:
    """Return respondent metadata with blanks replaced by ``filler``, for tools that reject empty cells."""
    return fill_blanks(
        _load_responses(spark, data_dir).select(*RESPONSE_FIELDS), filler
    )


def tagged_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each respondent's market, age band and preferred brand as ``name:value`` panel tags."""
    return reshape.tag_with_column_name(
        _load_responses(spark, data_dir).select("row_id", *_TRAITS), _TRAITS
    )


def packed_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each respondent's tagged traits into a comma-separated string for export back to the panel."""
    return reshape.pack_columns(
        tagged_traits(spark, data_dir), ["row_id"], _TRAITS, "tags"
    )


# Storage


def survey_response_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01"
) -> DataFrame:
    """Store the responses as of the cutoff, upsert later exports, and summarise each response's latest version."""
    store = responses.ResponseStore(spark, create_scratch_folder(spark, "responses"))
    for batch in split_at(_load_responses(spark, data_dir), "exported_at", cutoff):
        store.upsert(batch)
    return store.overview()


# Scores


def survey_response_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag responses for straight-lining (identical ratings throughout) or speeding."""
    return responses.flag_low_quality_responses(_load_responses(spark, data_dir))


def brand_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an attribute-by-brand matrix of mean ratings, laid out like the mapping sheet."""
    return scores.build_score_matrix(_load_ratings(spark, data_dir))


def brand_attribute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per market, brand and attribute."""
    return scores.compute_market_scores(_load_ratings(spark, data_dir))


def monthly_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated brands per attribute and month."""
    return scores.rank_top_brands(_load_ratings(spark, data_dir))


def brand_monthly_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly top-two-box shares per brand and attribute, and z-test the month-over-month changes."""
    return scores.compute_monthly_changes(_load_ratings(spark, data_dir))


def attribute_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between attribute ratings."""
    return scores.compute_attribute_correlations(_load_ratings(spark, data_dir))


def brand_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of brands among the respondents who rated both."""
    return scores.compare_brands_head_to_head(_load_ratings(spark, data_dir))


def brand_comment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each brand's free-text answers."""
    return scores.get_top_comment_words(_load_ratings(spark, data_dir))


# Models


def survey_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that target uniform marginal distributions for market and age band."""
    return compute_raking_weights(_load_responses(spark, data_dir))


def brand_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate brand strengths on a common scale from pairwise comparisons, even though brands vary by market."""
    return brand_models.estimate_strengths(_load_ratings(spark, data_dir))


def brand_key_drivers(
    spark: SparkSession, data_dir: str, outcome: str = "is one I would buy again"
) -> DataFrame:
    """Estimate each attribute's contribution to ``outcome``, which defaults to repurchase intent."""
    return brand_models.key_drivers(_load_ratings(spark, data_dir), outcome)


def brand_perceptual_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the brands onto a two-dimensional perceptual map."""
    return brand_models.perceptual_map(_load_ratings(spark, data_dir))


def respondent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into four segments by their attribute ratings."""
    return respondent_models.cluster_responses(_load_ratings(spark, data_dir))


def preferred_brand_model(
    spark: SparkSession, data_dir: str, new_from: str = "2023-10-01"
) -> DataFrame:
    """Predict each new respondent's preferred brand from their ratings, alongside their stated preference."""
    return respondent_models.predict_preferred_brand(
        _load_ratings(spark, data_dir), new_from
    )


def survey_rating_imputation(
    spark: SparkSession,
    data_dir: str,
    hide_attribute: str = "runs quietly",
    hide_from: str = "2023-10-01",
) -> DataFrame:
    """Impute missing ratings, along with a holdout set of known ratings for evaluating accuracy."""
    return respondent_models.impute_ratings(
        _load_ratings(spark, data_dir), hide_attribute, hide_from
    )
