"""Brand scores and comparisons. Each uses a single scan with map-side aggregation over low-cardinality keys."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.dates import (
    parse_month_prefix,
    format_month,
    previous_period_value,
)
from tidymill.functions.numbers import is_number, safe_divide
from tidymill.functions.text import PADDING_PATTERN, label, words
from tidymill.operators.matrices import pairwise_moments, sum_over_batches
from tidymill.operators.ranking import first_k_per_group, top_k_per_group
from tidymill.plans.shaping import constant_frame
from tidymill.surveys.long_form import to_long
from tidymill.surveys.ratings import BEST, WORST, Ratings


def _count_and_mean() -> tuple[Column, Column]:
    return F.count("*").alias("n_ratings"), (F.sum("rating") / F.count("*")).alias(
        "mean_rating"
    )


def _top_two_box_count() -> Column:
    return F.count_if(F.col("rating") >= BEST - 1)


def _get_ratings_with_month(ratings: Ratings) -> DataFrame:
    return ratings.long(parse_month_prefix("end_date").alias("month")).filter(
        F.col("month").isNotNull()
    )


def build_score_matrix(ratings: Ratings) -> DataFrame:
    """Build an attribute-by-brand matrix of mean ratings, laid out like the mapping sheet; unrated cells are null."""
    brands = ratings.questionnaire.brands
    attributes = ratings.questionnaire.attributes
    means = ratings.long().groupBy("attribute_no", "brand_no").agg(*_count_and_mean())
    means_by_attribute = means.groupBy("attribute_no").agg(
        F.map_from_entries(F.collect_list(F.struct("brand_no", "mean_rating"))).alias(
            "means"
        )
    )
    attributes_df = constant_frame(
        means.sparkSession, enumerate(attributes), "attribute_no int, attribute string"
    )
    brand_columns = (
        F.try_element_at("means", F.lit(brand_no)).alias(brand)
        for brand_no, brand in enumerate(brands)
    )
    return attributes_df.join(means_by_attribute, "attribute_no", "left").select(
        "attribute", *brand_columns
    )


def compute_market_scores(ratings: Ratings) -> DataFrame:
    """Compute the rating count, mean, standard deviation and top-two-box share per market, brand and attribute."""
    grouped = ratings.long(label("market").alias("market")).groupBy(
        "market", "brand_no", "attribute_no"
    )
    top_two_share = (_top_two_box_count() / F.count("*")).alias("top_two_share")
    return ratings.named(
        grouped.agg(
            *_count_and_mean(),
            F.stddev_samp("rating").alias("sd_rating"),
            top_two_share,
        )
    )


def rank_top_brands(ratings: Ratings, k: int = 3, min_ratings: int = 3) -> DataFrame:
    """Return the top ``k`` brands by mean rating per month and attribute, among those with at least ``min_ratings``."""
    means = (
        _get_ratings_with_month(ratings)
        .groupBy(F.col("month").alias("survey_month"), "attribute_no", "brand_no")
        .agg(*_count_and_mean())
        .filter(F.col("n_ratings") >= min_ratings)
    )
    top_brands = top_k_per_group(
        means, ["survey_month", "attribute_no"], "mean_rating", k
    )
    return ratings.named(top_brands).withColumn(
        "survey_month", format_month("survey_month")
    )


def compute_monthly_changes(ratings: Ratings) -> DataFrame:
    """Compute monthly top-two-box shares (4s and 5s), with a pooled two-proportion z-test against the prior month."""
    group_keys = ["brand_no", "attribute_no"]
    monthly = (
        _get_ratings_with_month(ratings)
        .groupBy(*group_keys, "month")
        .agg(F.count("*").alias("n"), _top_two_box_count().alias("good"))
    )
    lagged = monthly.withColumns(
        {
            f"{name}0": previous_period_value(name, group_keys, "month")
            for name in ("n", "good")
        }
    )
    n, top_two, prev_n, prev_top_two = map(F.col, ("n", "good", "n0", "good0"))
    pooled = (top_two + prev_top_two) / (n + prev_n)
    changes = lagged.select(
        *group_keys,
        format_month("month").alias("survey_month"),
        n.alias("n_ratings"),
        (top_two / n).alias("top_two_share"),
        (prev_top_two / prev_n).alias("previous_share"),
        safe_divide(
            top_two / n - prev_top_two / prev_n,
            F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / prev_n)),
        ).alias("z_score"),
    )
    return ratings.named(changes)


def compute_attribute_correlations(ratings: Ratings) -> DataFrame:
    """Compute the Pearson correlation for each pair of attributes, over the response-brand rows rated on both."""

    def compute_scaled_covariance(sum_xy: str, sum_x: str, sum_y: str) -> Column:
        # Use exact decimal arithmetic so that a constant rating has a variance of exactly zero.
        n, sum_xy, sum_x, sum_y = (
            F.col(name).cast("decimal(19,0)") for name in ("n", sum_xy, sum_x, sum_y)
        )
        return (n * sum_xy - sum_x * sum_y).cast("double")

    denominator = F.sqrt(
        compute_scaled_covariance("sum_xx", "sum_x", "sum_x")
        * compute_scaled_covariance("sum_yy", "sum_y", "sum_y")
    )
    raw_correlation = (
        compute_scaled_covariance("sum_xy", "sum_x", "sum_y") / denominator
    )
    correlation = F.when(
        denominator > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_correlation))
    )
    attribute_name = ratings.questionnaire.attribute_name
    return (
        pairwise_moments(ratings.per_brand(), "ratings")
        .filter(F.col("x") < F.col("y"))
        .select(
            attribute_name("x").alias("attribute_a"),
            attribute_name("y").alias("attribute_b"),
            F.col("n").alias("n_observations"),
            correlation.alias("correlation"),
        )
    )


def count_pairwise_outcomes(ratings: Ratings) -> DataFrame:
    """Count ``a_wins``, ``b_wins`` and ``draws`` per ``attribute_no`` and ordered pair of brands ``a`` and ``b``.

    Includes self-pairs, for which every rating is a draw.
    """
    n_brands, n_attributes = ratings.shape
    scale = range(WORST, BEST + 1)

    def count_batch_outcomes(grids):
        by_attribute = (
            grids.reshape(len(grids), n_brands, n_attributes).transpose(2, 0, 1).copy()
        )
        wins, draws = np.zeros((2, n_attributes, n_brands, n_brands))
        for attribute_no, rating_matrix in enumerate(by_attribute):
            lower_mask = np.zeros(rating_matrix.shape)
            for rating in scale:
                equal_mask = (rating_matrix == rating).astype(np.float64)
                wins[attribute_no] += equal_mask.T @ lower_mask
                draws[attribute_no] += equal_mask.T @ equal_mask
                lower_mask += equal_mask
        return wins, wins.transpose(0, 2, 1), draws

    return sum_over_batches(
        ratings.per_response(),
        "grid",
        count_batch_outcomes,
        ["attribute_no", "a", "b"],
        ["a_wins", "b_wins", "draws"],
    )


def compare_brands_head_to_head(ratings: Ratings) -> DataFrame:
    """Count wins and draws per attribute and pair of brands, among the responses that rate both."""
    brand_names = [
        ratings.questionnaire.brand_name(side).alias(f"brand_{side}") for side in "ab"
    ]
    pairs = count_pairwise_outcomes(ratings).select(
        "attribute_no", *brand_names, "a_wins", "b_wins", "draws"
    )
    return ratings.named(pairs.filter(F.col("brand_a") < F.col("brand_b")))


def get_top_comment_words(ratings: Ratings, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words in each brand's non-numeric answers."""
    comments = to_long(ratings.responses, ratings.questionnaire, ids=()).filter(
        ~is_number("value")
    )
    tokens = comments.select(
        "brand", F.explode(words("value", f"{PADDING_PATTERN}+")).alias("word")
    )
    counts = tokens.groupBy("brand", "word").agg(F.count("*").alias("n_uses"))
    return first_k_per_group(counts, ["brand"], [F.desc("n_uses"), "word"], k)
