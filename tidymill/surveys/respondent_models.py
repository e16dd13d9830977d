"""Respondent-level models: segmentation, preferred brand prediction and rating imputation."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import string_array_literal, is_true
from tidymill.functions.text import label
from tidymill.operators.matrices import pairwise_moments, collect_dense_arrays
from tidymill.plans.scratch import materialize
from tidymill.plans.shaping import constant_frame, prevent_filter_pushdown
from tidymill.surveys.ratings import BEST, WORST, Ratings


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _count_given_ratings(ratings: Column | str) -> Column:
    return F.size(F.array_remove(ratings, 0))


def _mean_given_rating(ratings: Column | str) -> Column:
    """Return the mean of the non-missing ratings, or null if there are none."""
    return F.try_divide(_array_sum(ratings), _count_given_ratings(ratings))


def attribute_means(ratings: Ratings) -> DataFrame:
    """Return each response's ``row_id``, ``n_ratings`` and mean rating per attribute (``mean_0``, ``mean_1``, ...)."""
    n_attributes = ratings.shape[1]
    brands = string_array_literal(ratings.questionnaire.brands)

    def compute_attribute_mean(_: Column, attribute_no: Column) -> Column:
        return _mean_given_rating(
            F.transform(
                brands,
                lambda _, brand_no: F.get(
                    "grid", brand_no * n_attributes + attribute_no
                ),
            )
        )

    means = F.transform(
        string_array_literal(ratings.questionnaire.attributes), compute_attribute_mean
    ).alias("means")
    profiles = ratings.per_response("row_id").select(
        "row_id", _count_given_ratings("grid").alias("n_ratings"), means
    )
    return profiles.select(
        "row_id",
        "n_ratings",
        *(F.get("means", i).alias(f"mean_{i}") for i in range(n_attributes)),
    )


def cluster_responses(ratings: Ratings, k: int = 4, seed: int = 1) -> DataFrame:
    """Cluster responses by their mean rating per attribute using k-means.

    Attributes with no ratings are ignored, and responses missing any other attribute are excluded.
    ``distance`` is the Euclidean distance from a response's feature vector to its ``segment`` centroid.
    """
    spark = ratings.responses.sparkSession
    attribute_indices = range(ratings.shape[1])
    profiles = materialize(attribute_means(ratings)).filter(F.col("n_ratings") > 0)
    counts = profiles.agg(
        *(F.count(name).alias(name) for name in profiles.columns)
    ).first()
    feature_columns = [f"mean_{i}" for i in attribute_indices if counts[f"mean_{i}"]]
    complete_cases = profiles.dropna(subset=["row_id", *feature_columns])
    if complete_cases.isEmpty():
        return constant_frame(
            spark, [], "row_id long, n_ratings int, segment int, distance double"
        )

    features_df = complete_cases.withColumn(
        "features", array_to_vector(F.array(*feature_columns))
    )
    clustered = (
        KMeans(k=k, seed=seed, maxIter=40, tol=1e-2)
        .fit(features_df)
        .transform(features_df)
    )
    centroids = np.array(
        collect_dense_arrays(clustered.groupBy("prediction").avg(*feature_columns), [k])
    ).T
    centroid = F.lit(centroids.tolist())[F.col("prediction")]
    distance = F.sqrt(
        _array_sum(
            F.zip_with(F.array(*feature_columns), centroid, lambda x, y: (x - y) ** 2)
        )
    )
    return clustered.select(
        "row_id",
        "n_ratings",
        (F.col("prediction") + 1).alias("segment"),
        distance.alias("distance"),
    )


def brand_candidates(ratings: Ratings) -> DataFrame:
    """Return ``row_id``, ``exported_at`` and ``candidates`` for each response that rates at least one brand.

    A candidate is a rated ``brand``, with ``features`` that compare it with the response's other brands.
    ``is_stated`` marks the respondent's stated preference.
    """
    n_attributes = ratings.shape[1]

    def build_candidate(brand: Column, brand_no: Column) -> Column:
        brand_ratings = F.slice("grid", brand_no * n_attributes + 1, n_attributes)
        is_stated = is_true(brand == F.col("stated")).alias("is_stated")
        return F.struct(
            brand.alias("brand"),
            is_stated,
            brand_ratings.alias("ratings"),
            _mean_given_rating(brand_ratings).alias("mean"),
        )

    def add_features(candidate: Column) -> Column:
        brand_ratings = candidate["ratings"]
        mean = candidate["mean"]
        means = F.col("rated.mean")
        summary_features = F.array(
            mean - _array_sum(means) / F.size(means),
            mean - F.array_max(means),
            F.ln(F.size(means)),
            _count_given_ratings(brand_ratings) / F.size(brand_ratings),
        )
        centred_ratings = F.transform(
            brand_ratings,
            lambda rating: F.when(rating > 0, rating - mean).otherwise(0.0),
        )
        return candidate.withField(
            "features", F.concat(summary_features, centred_ratings)
        ).dropFields("ratings", "mean")

    candidates = F.transform(
        string_array_literal(ratings.questionnaire.brands), build_candidate
    )
    rated_candidates = F.filter(
        candidates, lambda candidate: candidate["mean"].isNotNull()
    ).alias("rated")
    responses = ratings.per_response(
        "row_id", "exported_at", label("preferred_brand").alias("stated")
    )
    eligible_responses = prevent_filter_pushdown(
        responses.select("row_id", "exported_at", rated_candidates)
    ).filter(F.size("rated") > 0)
    return eligible_responses.select(
        "row_id", "exported_at", F.transform("rated", add_features).alias("candidates")
    )


def predict_preferred_brand(ratings: Ratings, cutoff: str) -> DataFrame:
    """Predict the preferred brand, among those rated, for each response exported on or after ``cutoff``.

    A logistic regression, trained on earlier responses that rated their preferred brand, scores each
    candidate by how its ratings compare with the respondent's other candidates.
    """
    responses = materialize(brand_candidates(ratings))
    is_new = F.col("exported_at") >= cutoff
    labelled = responses.filter(
        F.array_contains("candidates.is_stated", True) & ~is_new
    )
    scorer = _fit_preference_scorer(labelled.select(F.inline("candidates")))
    scored = F.transform(
        "candidates",
        lambda candidate: F.struct(
            scorer(candidate["features"]), candidate["brand"].alias("brand")
        ),
    )
    stated = F.filter("candidates", lambda candidate: candidate["is_stated"])
    return responses.filter(is_new).select(
        "row_id",
        F.size("candidates").alias("n_candidates"),
        F.array_max(stated["brand"]).alias("actual_brand"),
        F.array_max(scored)["brand"].alias("predicted_brand"),
    )


def _fit_preference_scorer(examples: DataFrame) -> Callable[[Column], Column]:
    """Fit a linear scorer for candidate features. Without negative examples, fall back to ranking by mean rating."""
    if examples.filter(~F.col("is_stated")).isEmpty():
        return lambda features: features[0]
    training_df = examples.select(
        array_to_vector("features").alias("features"),
        F.col("is_stated").cast("double").alias("label"),
    )
    weights = F.lit(
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
        .fit(training_df)
        .coefficients.tolist()
    )
    return lambda features: _array_sum(
        F.zip_with(features, weights, lambda feature, weight: feature * weight)
    )


def impute_ratings(
    ratings: Ratings,
    holdout_attribute: str | None = None,
    holdout_start: str | None = None,
) -> DataFrame:
    """Impute an ``estimate`` for each missing attribute rating of a brand that the response partially rated.

    A brand's ratings are modelled as multivariate normal around that brand's means, and a missing rating
    is imputed as its conditional expectation given the observed ones. To measure the error, ratings for
    ``holdout_attribute`` in rows exported on or after ``holdout_start`` can be held out from all estimates;
    their actual values are returned as ``hidden_rating``.
    """
    attributes = ratings.questionnaire.attributes
    holdout_index = (
        attributes.index(holdout_attribute) if holdout_attribute in attributes else -1
    )
    masked_ratings = F.transform(
        "ratings",
        lambda rating, i: F.when(F.col("hides") & (i == holdout_index), 0).otherwise(
            rating
        ),
    )
    is_holdout = is_true(F.col("exported_at") >= F.lit(holdout_start)).alias("hides")
    profiles = materialize(
        ratings.per_brand("row_id", is_holdout).withColumn("visible", masked_ratings)
    )
    profiles = profiles.filter(F.array_max("visible") > 0)

    cell_stats = (
        profiles.select(
            "brand_no", F.posexplode("visible").alias("attribute_no", "rating")
        )
        .groupBy("brand_no", "attribute_no")
        .agg(F.count_if(F.col("rating") > 0), F.sum("rating"))
    )
    counts, sums = collect_dense_arrays(cell_stats, ratings.shape)
    moments = collect_dense_arrays(
        pairwise_moments(profiles, "visible"), [len(attributes)] * 2
    )
    estimates = _build_rating_estimator(
        *_fit_multivariate_normal(counts, sums, moments)
    )("brand_no", "visible")

    attribute_no = F.col("attribute_no")
    return ratings.named(
        profiles.select("*", F.posexplode(estimates).alias("attribute_no", "estimate"))
        .filter(
            (F.col("visible")[attribute_no] == 0)
            & attribute_no.isin(np.flatnonzero(counts.any(axis=0)).tolist())
        )
        .withColumn(
            "hidden_rating",
            F.nullif(F.col("ratings")[attribute_no].cast("int"), F.lit(0)),
        )
        .select("row_id", "brand_no", "attribute_no", "hidden_rating", "estimate")
    )


def _fit_multivariate_normal(
    counts: np.ndarray,
    sums: np.ndarray,
    moments: list[np.ndarray],
    prior_count: int = 10,
    min_variance: float = 0.3,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate brand means, shrunk towards the global means for small samples, and the within-brand covariance."""
    global_means = sums.sum(axis=0) / np.maximum(counts.sum(axis=0), 1)
    means = (sums + prior_count * global_means) / (counts + prior_count)
    n, sum_x, sum_y, _, _, sum_xy = moments
    n = np.maximum(n, 1)
    brand_effects = (means - global_means) * np.sqrt(
        counts / np.maximum(counts.sum(axis=0), 1)
    )
    covariance = (sum_xy - sum_x * sum_y / n) / n - brand_effects.T @ brand_effects
    # Pairwise covariances use different row subsets, so clip the eigenvalues to keep the matrix positive definite.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return means, eigenvectors * np.maximum(eigenvalues, min_variance) @ eigenvectors.T


def _build_rating_estimator(
    means: np.ndarray, covariance: np.ndarray
) -> Callable[..., Column]:
    """Build a UDF that returns the expected rating for every attribute, given a brand and its observed ratings."""
    n_attributes = len(covariance)

    @F.arrow_udf("array<double>")
    def estimate_ratings(brand_no: pa.Array, ratings: pa.Array) -> pa.Array:
        rating_matrix = ratings.flatten().to_numpy().reshape(len(ratings), n_attributes)
        brand_means = means[brand_no.to_numpy()]
        is_observed = rating_matrix > 0
        observed_cov = np.where(
            is_observed[:, :, None] & is_observed[:, None, :],
            covariance,
            np.eye(n_attributes),
        )
        weighted_residuals = np.linalg.solve(
            observed_cov,
            np.where(is_observed, rating_matrix - brand_means, 0.0)[:, :, None],
        )[:, :, 0]
        estimates = np.clip(brand_means + weighted_residuals @ covariance, WORST, BEST)
        return pa.ListArray.from_arrays(
            np.arange(len(rating_matrix) + 1, dtype=np.int32) * n_attributes,
            estimates.ravel(),
        )

    return estimate_ratings
