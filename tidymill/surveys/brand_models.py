"""Statistical models of brand and attribute ratings.

Spark reduces all responses to sufficient statistics, whose size depends on the questionnaire
rather than the data volume. The resulting small systems are solved with NumPy.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.operators.matrices import sum_over_batches, collect_dense_arrays
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import constant_frame
from tidymill.surveys.ratings import Ratings
from tidymill.surveys.scores import count_pairwise_outcomes


def fit_bradley_terry(
    scores: np.ndarray, tolerance: float = 1e-13, max_iter: int = 500
) -> np.ndarray:
    """Return maximum-likelihood Bradley-Terry strengths, summing to 1, from a matrix of pairwise scores.

    All off-diagonal scores must be positive. Newton's method is used because the usual fixed-point
    iteration converges slowly when groups of brands are rarely compared, such as across markets.
    """
    n_comparisons = scores + scores.T
    log_strength = np.zeros(len(scores))
    for _ in range(max_iter):
        win_prob = 1 / (1 + np.exp(log_strength[None, :] - log_strength[:, None]))
        gradient = (scores * win_prob.T - scores.T * win_prob).sum(axis=1)
        weights = n_comparisons * win_prob * win_prob.T
        neg_hessian = np.diag(weights.sum(axis=1)) - weights
        # Only ratios matter, so hold the first strength fixed. Damp large steps to avoid overshooting.
        step = np.linalg.solve(neg_hessian[1:, 1:], gradient[1:])
        step_norm = np.abs(step).max(initial=0.0)
        log_strength[1:] += step / max(1.0, 2 * step_norm)
        if step_norm < tolerance:
            break
    return np.exp(log_strength) / np.exp(log_strength).sum()


def estimate_strengths(ratings: Ratings) -> DataFrame:
    """Return each rated brand's ``points`` from pairwise comparisons and its Bradley-Terry ``strength``.

    A win scores one point and a draw half a point. The fit adds a pseudocount of one win for each brand
    against every other, which keeps brands that were never compared on a common scale.
    """
    n_brands = ratings.shape[0]
    totals_df = (
        count_pairwise_outcomes(ratings)
        .groupBy("a", "b")
        .agg(F.sum("a_wins") + F.sum("draws") / 2)
    )
    (points,) = collect_dense_arrays(totals_df, [n_brands, n_brands])
    rated_idx = np.flatnonzero(points.diagonal())
    off_diagonal = 1 - np.eye(len(rated_idx))
    points = points[np.ix_(rated_idx, rated_idx)] * off_diagonal
    brands = [ratings.questionnaire.brands[i] for i in rated_idx]
    rows = zip(brands, points.sum(axis=1), fit_bradley_terry(points + off_diagonal))
    return constant_frame(
        totals_df.sparkSession, rows, "brand string, points double, strength double"
    )


def key_drivers(ratings: Ratings, outcome: str, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of ``outcome`` on all other rated attributes, with an unpenalized intercept.

    Only complete cases are used: each observation is a response-brand pair rated on all of these attributes.
    """
    spark = ratings.responses.sparkSession
    attributes = ratings.questionnaire.attributes
    schema = (
        "attribute string, coefficient double, intercept double, n_observations long"
    )
    profiles_df = materialize(ratings.per_brand())
    rated_df = profiles_df.select(
        F.posexplode("ratings").alias("attribute_no", "rating")
    ).filter(F.col("rating") > 0)
    rated_idx = sorted(
        row.attribute_no for row in rated_df.select("attribute_no").distinct().collect()
    )
    if outcome not in (attributes[i] for i in rated_idx):
        return constant_frame(spark, [], schema)

    def compute_gram_matrix(batch):
        design_matrix = np.column_stack([batch, np.ones(len(batch))])
        return [design_matrix.T @ design_matrix]

    complete_df = profiles_df.filter(
        F.size(F.array_remove("ratings", F.lit(0).cast("tinyint"))) == len(rated_idx)
    )
    gram_df = sum_over_batches(
        complete_df, "ratings", compute_gram_matrix, ["x", "y"], ["total"]
    )
    (gram,) = collect_dense_arrays(gram_df, [len(attributes) + 1] * 2)
    sums, n = gram[-1], gram[-1, -1]
    if not n:
        return constant_frame(spark, [], schema)

    y_idx = attributes.index(outcome)
    x_idx = np.array([i for i in rated_idx if i != y_idx], dtype=int)
    centred = gram - np.outer(sums, sums) / n
    coefficients = np.linalg.solve(
        centred[np.ix_(x_idx, x_idx)] + penalty * np.eye(len(x_idx)),
        centred[x_idx, y_idx],
    )
    intercept = (sums[y_idx] - sums[x_idx] @ coefficients) / n
    return constant_frame(
        spark,
        [(attributes[i], c, intercept, int(n)) for i, c in zip(x_idx, coefficients)],
        schema,
    )


def perceptual_map(ratings: Ratings) -> DataFrame:
    """Project each rated brand onto the first two principal components of the brands' mean ratings.

    Missing means are imputed with the attribute average. Each axis is oriented so that the score
    with the largest magnitude is positive.
    """
    means_df = ratings.long().groupBy("brand_no", "attribute_no").agg(F.avg("rating"))
    (means,) = collect_dense_arrays(means_df, ratings.shape)
    rated_idx = np.flatnonzero(means.any(axis=1))
    means = means[rated_idx]
    is_observed = means > 0
    centred = np.where(
        is_observed,
        means - means.sum(axis=0) / np.maximum(is_observed.sum(axis=0), 1),
        0.0,
    )

    left_vectors, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
    axes = np.zeros((2, len(rated_idx)))
    for axis, vector, singular_value in zip(axes, left_vectors.T, singular_values):
        if singular_value > 1e-12:
            axis[:] = vector * singular_value * np.sign(vector[np.abs(vector).argmax()])
    brands = [ratings.questionnaire.brands[i] for i in rated_idx]
    return constant_frame(
        means_df.sparkSession,
        zip(brands, *axes),
        "brand string, axis_1 double, axis_2 double",
    )
