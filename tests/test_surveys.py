"""Tests for survey file and table jobs, and for the models against brute-force results or held-out data."""

from collections import Counter
from datetime import datetime
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_rows_equal,
    get_physical_plan,
    run_sql,
    stopping_before_publish,
    to_sorted_tuples,
)
from tidymill.functions.columns import as_column, quoted
from tidymill.plans.shaping import constant_frame
from tidymill.sources.datasets import load
from tidymill.sources.files import read_csv
from tidymill.sources.snapshots import SnapshotTable
from tidymill.surveys import long_form, queries, respondent_models
from tidymill.surveys.brand_models import (
    fit_bradley_terry,
    key_drivers,
    perceptual_map,
    estimate_strengths,
)
from tidymill.surveys.duckdb_sql import SURVEY_CTES
from tidymill.surveys.frequencies import frequencies_from_csv
from tidymill.surveys.questionnaire import Questionnaire
from tidymill.surveys.ratings import Ratings
from tidymill.surveys.responses import ResponseStore
from tidymill.surveys.weighting import compute_raking_weights

CUTOFF = "2023-10-01"


@pytest.fixture
def rated(data_dir) -> pd.DataFrame:
    """Return all ratings in long format, computed independently with DuckDB."""
    return run_sql(data_dir, f"WITH {SURVEY_CTES} FROM ratings").to_pandas()


def load_ratings(spark, input_dir):
    return Ratings.of(
        load(spark, input_dir, "survey_responses"),
        load(spark, input_dir, "survey_mapping"),
    )


def test_exports_wide_csv_in_long_format(spark, tmp_path, caplog):
    (tmp_path / "sheet.csv").write_text(
        "Attribute,North & Co,Sun-Ray\nquiet,low-noise_1,low-noise_2\ncheap,price.1,\nnew,stale,\n"
    )
    (tmp_path / "wide.csv").write_text(
        "ResponseId,EndDate,low-noise_1,low-noise_2,price.1,Unused\n"
        'r1,2020-03-01,"yes, very",10:30,,x\nr2,,"two\nlines", 2 ,3,y\n'
    )
    inputs = (spark, f"{tmp_path}/wide.csv", f"{tmp_path}/sheet.csv")
    id_columns = ["ResponseId", "EndDate"]
    expected = [
        ("r1", "2020-03-01", "North & Co", "quiet", "yes, very"),
        ("r1", "2020-03-01", "Sun-Ray", "quiet", "10:30"),
        ("r1", "2020-03-01", "North & Co", "cheap", None),
        ("r2", None, "North & Co", "quiet", "two\nlines"),
        ("r2", None, "Sun-Ray", "quiet", " 2 "),
        ("r2", None, "North & Co", "cheap", "3"),
    ]
    long_form.export_long(*inputs, f"{tmp_path}/long", id_columns)
    assert_rows_equal(read_csv(spark, f"{tmp_path}/long"), expected)
    assert "stale" in caplog.text
    with pytest.raises(AnalysisException, match="already exists"):
        long_form.export_long(*inputs, f"{tmp_path}/long", id_columns)
    assert_rows_equal(
        long_form.long_from_csv(*inputs, id_columns, "null"),
        [[value or "null" for value in row] for row in expected],
    )


def test_long_export_is_compressed_unless_disabled(spark, tmp_path):
    codes = [f"q{i}" for i in range(200)]
    response_ids = [f"response-{i}" for i in range(20)]
    (tmp_path / "sheet.csv").write_text(
        "\n".join(["Attribute,Acme", *(f"about {code},{code}" for code in codes)])
    )
    wide_rows = [
        ["ResponseId", "EndDate", *codes],
        *(
            [response_id, "2020-03-01 10:30:00", *"5" * len(codes)]
            for response_id in response_ids
        ),
    ]
    (tmp_path / "wide.csv").write_text("\n".join(map(",".join, wide_rows)))
    inputs = (spark, f"{tmp_path}/wide.csv", f"{tmp_path}/sheet.csv")
    long_form.export_long(*inputs, f"{tmp_path}/default")
    long_form.export_long(*inputs, f"{tmp_path}/plain", compression="none")

    default_files = list(tmp_path.glob("default/part-*"))
    plain_files = list(tmp_path.glob("plain/part-*.csv"))
    assert 5 * sum(file.stat().st_size for file in default_files) < sum(
        file.stat().st_size for file in plain_files
    )
    expected = [
        (response_id, "2020-03-01 10:30:00", "Acme", f"about {code}", "5")
        for response_id in response_ids
        for code in codes
    ]
    assert_rows_equal(read_csv(spark, f"{tmp_path}/default"), expected)
    for files in (default_files, plain_files):
        actual_pdf = pd.concat(pd.read_csv(file, dtype=str) for file in files)
        assert list(actual_pdf.columns) == [
            "ResponseId",
            "EndDate",
            "brand",
            "attribute",
            "value",
        ]
        assert sorted(actual_pdf.itertuples(index=False, name=None)) == sorted(expected)


@pytest.mark.parametrize("limits", ["monkeypatch", "small_limits"])
def test_to_long_handles_large_mapping(spark, request, limits):
    request.getfixturevalue(limits)
    mapping_df = spark.range(4_000).selectExpr(
        "string(id) AS statement", *(f"'q{i % 2}' AS brand{i}" for i in range(60))
    )
    responses_df = constant_frame(
        spark, [("r1", None, "5")], "response_id string, end_date string, q1 string"
    )
    long_df = long_form.to_long(
        responses_df, Questionnaire.resolve(mapping_df, responses_df)
    )
    counts_df = long_df.groupBy("value").agg(
        F.count_distinct("brand", "attribute"), F.count("*")
    )
    assert_rows_equal(counts_df, [("5", 120_000, 120_000)])


@pytest.mark.parametrize("n_files", [1, 2])
def test_csv_headers_are_case_sensitive(spark, tmp_path, n_files):
    (tmp_path / "sheet.csv").write_text(
        "statement,Attribute,Acme,ACME\nquiet,Q12,Q1,q1\n"
    )
    (tmp_path / "wide").mkdir()
    for i in range(n_files):
        (tmp_path / f"wide/{i}.csv").write_text(
            'ResponseId,EndDate,Q1,q1,Q12\nr,d,upper,"a \\"b\\"",third\n'
        )
    long_df = long_form.long_from_csv(
        spark, f"{tmp_path}/wide", f"{tmp_path}/sheet.csv", escape="\\", multiline=False
    )
    answers = [("Attribute", "third"), ("Acme", "upper"), ("ACME", 'a "b"')]
    assert_rows_equal(
        long_df,
        [("r", "d", brand, "quiet", value) for brand, value in answers] * n_files,
    )


def test_answer_frequencies_count_rows_and_respondents(spark, tmp_path):
    rows = [
        "r1,2023-04-01,yes",
        " r1,2023-04-09, yes",
        ",2023-04-02,yes",
        'r2,2023-04-03,"a\\\\\nb"',
    ]
    rows += ["r3,2023-04-05,", "r1,,no"]
    (tmp_path / "export.csv").write_text("\n".join(["ResponseId,EndDate,q", *rows]))
    assert_rows_equal(
        frequencies_from_csv(spark, str(tmp_path), escape="\\"),
        [
            ("2023-04", "q", "yes", 3, 1, 0.75),
            ("2023-04", "q", "a\\\nb", 1, 1, 0.25),
            ("2023-04", "q", None, 1, 1, None),
            (None, "q", "no", 1, 1, 1.0),
        ],
    )


def test_drops_unmapped_columns(spark, data_dir):
    codes = run_sql(
        data_dir,
        f"WITH {SURVEY_CTES} SELECT question FROM questions SEMI JOIN cells USING (question) ORDER BY 1",
    )
    expected = run_sql(data_dir, "FROM survey_responses").select(
        ["response_id", "end_date", *codes[0].to_pylist()]
    )
    actual_df = queries.mapped_answer_sheet(spark, data_dir)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, to_sorted_tuples(expected))


def test_upsert_keeps_latest_record_regardless_of_batch_order(
    spark, awkward_dir, tmp_path
):
    responses_df = load(spark, awkward_dir, "survey_responses")
    old_df, middle_df, new_df = (
        responses_df.where(F.month("exported_at").between(*months))
        for months in [(1, 3), (4, 7), (7, 12)]
    )
    ResponseStore(spark, str(tmp_path)).upsert(middle_df)
    with stopping_before_publish(), pytest.raises(Stopped):
        ResponseStore(spark, str(tmp_path)).upsert(new_df)
    for batch_df in (new_df, old_df, new_df):
        ResponseStore(spark, str(tmp_path)).upsert(batch_df)

    rows = [
        (row[0], row[1], (row.response_id or "").strip() or None, *row[3:])
        for row in responses_df.collect()
    ]
    latest_by_id = {
        row[2]: row for row in sorted(rows, key=lambda row: (row[1], row[0])) if row[2]
    }
    store = ResponseStore(spark, str(tmp_path))
    assert_rows_equal(store.latest(), latest_by_id.values())
    assert_rows_equal(store.quarantined(), [row for row in rows if not row[2]])


def make_responses(spark, *rows):
    """Build a responses DataFrame from tuples of row ID, export month, response ID and two answers."""
    string_fields = "response_id string, `q.1` string, response string, end_date string"
    schema = f"row_id long, exported_at timestamp_ntz, {string_fields}"
    return constant_frame(
        spark,
        [
            (row_id, datetime(2023, month, 1), *rest, None)
            for row_id, month, *rest in rows
        ],
        schema,
    )


def test_upsert_replaces_entire_rows_and_overview_prunes_answer_columns(
    spark, tmp_path
):
    first_df = make_responses(
        spark, (1, 1, "a", "1", "2"), (2, 1, "b", "", None), (3, 1, None, "3", None)
    )
    second_df = make_responses(
        spark,
        (4, 8, " a ", None, None),
        *[(5, 8, "c", "4", "5")] * 2,
        (6, 8, " ", None, None),
    )
    store = ResponseStore(spark, str(tmp_path))
    for batch_df in (
        make_responses(spark),
        first_df,
        second_df.select(*map(quoted, reversed(second_df.columns))),
        first_df,
    ):
        store.upsert(batch_df)

    assert_rows_equal(
        store.overview(),
        [("a", 4, None, 0), ("b", 2, None, 1), *[("c", 5, None, 2)] * 2],
    )
    assert store.latest().columns == store.quarantined().columns == first_df.columns
    columns = ["row_id", "`q.1`", "response"]
    assert_rows_equal(
        store.latest().select(columns),
        [(4, None, None), (2, "", None), *[(5, "4", "5")] * 2],
    )
    assert_rows_equal(
        store.quarantined().select(columns), [(3, "3", None), (6, None, None)]
    )
    assert "q.1" not in get_physical_plan(store.overview())
    assert "q.1" not in SnapshotTable(spark, str(tmp_path)).read().columns


def test_upsert_supports_existing_table_with_flat_schema(spark, tmp_path):
    existing_df = make_responses(spark, (1, 1, "a", "1", "2"), (2, 1, "b", "3", None))
    SnapshotTable(spark, str(tmp_path), ["shelf"]).append(
        existing_df.withColumn("shelf", F.lit("2023-Q1"))
    )
    store = ResponseStore(spark, str(tmp_path))
    store.upsert(make_responses(spark, (3, 8, "a", None, None)))
    assert_rows_equal(store.overview(), [("a", 3, None, 0), ("b", 2, None, 1)])
    assert store.latest().columns == existing_df.columns


def test_single_raking_pass_scales_by_market_then_age_band(spark):
    rows = [
        (1, "north", "young"),
        (2, "north", "young"),
        (3, "north", "old"),
        (4, "south", "old"),
        (5, " ", "old"),
    ]
    responses_df = constant_frame(
        spark, rows, "row_id long, market string, age_band string"
    )
    weights_df = compute_raking_weights(responses_df, passes=1).select(
        "row_id", "weight"
    )
    assert_rows_equal(weights_df, [(1, 1.0), (2, 1.0), (3, 0.5), (4, 1.5)])


def test_score_matrix_matches_mapping_layout(spark, data_dir, rated):
    mapping = run_sql(data_dir, "FROM survey_mapping")
    means = rated.groupby(["attribute", "brand"]).rating.mean().to_dict()
    attributes = set(mapping["attribute"].to_pylist()) - {None}
    matrix_df = queries.brand_score_matrix(spark, data_dir)
    assert matrix_df.columns == mapping.column_names
    assert_rows_equal(
        matrix_df,
        [
            (name, *(means.get((name, brand)) for brand in mapping.column_names[1:]))
            for name in attributes
        ],
    )


def test_brand_strengths_reproduce_observed_points(spark, data_dir, rated):
    points = Counter()
    for _, group in rated.groupby(["row_id", "attribute"]):
        for (a, rating_a), (b, rating_b) in permutations(
            zip(group.brand, group.rating), 2
        ):
            points[a, b] += (rating_a > rating_b) + (rating_a == rating_b) / 2
    actual = {
        row.brand: row for row in queries.brand_strengths(spark, data_dir).collect()
    }
    assert set(actual) == set(rated.brand) and sum(
        row.strength for row in actual.values()
    ) == pytest.approx(1)
    for a, row_a in actual.items():
        other_brands = [b for b in actual if b != a]
        expected = sum(
            (points[a, b] + points[b, a] + 2)
            * row_a.strength
            / (row_a.strength + actual[b].strength)
            for b in other_brands
        )
        assert row_a.points == sum(points[a, b] for b in other_brands)
        assert expected == pytest.approx(row_a.points + len(other_brands), rel=1e-10)


def test_models_handle_single_brand_and_incomplete_responses(spark):
    mapping_df = constant_frame(
        spark, [("quiet", "q"), ("again", "a")], "attribute string, only string"
    )
    rows = [
        (1, datetime(2023, 12, 1), "only", "4", None),
        (2, datetime(2023, 1, 1), "only", None, "2"),
    ]
    schema = "row_id long, exported_at timestamp_ntz, preferred_brand string, q string, a string"
    ratings = Ratings.of(constant_frame(spark, rows, schema), mapping_df)
    assert_rows_equal(estimate_strengths(ratings), [("only", 0.0, 1.0)])
    assert_rows_equal(perceptual_map(ratings), [("only", 0.0, 0.0)])
    assert_rows_equal(key_drivers(ratings, "again"), [])
    assert_rows_equal(respondent_models.cluster_responses(ratings), [])
    assert_rows_equal(
        respondent_models.predict_preferred_brand(ratings, CUTOFF),
        [(1, 1, "only", "only")],
    )
    expected = [(1, "only", "again", None, 2.0), (2, "only", "quiet", None, 4.0)]
    assert_rows_equal(respondent_models.impute_ratings(ratings), expected)

    outcome_only_ratings = Ratings(
        ratings.responses.where("row_id = 2"), ratings.questionnaire
    )
    assert_rows_equal(key_drivers(outcome_only_ratings, "again"), [])
    assert_rows_equal(
        respondent_models.cluster_responses(outcome_only_ratings), [(2, 1, 1, 0.0)]
    )


def test_bradley_terry_handles_single_brand_and_extreme_imbalance():
    assert fit_bradley_terry(np.zeros((1, 1))).tolist() == [1.0]
    assert fit_bradley_terry(np.array([[0, 1e12], [1, 0]]))[1] == pytest.approx(
        1e-12, rel=1e-9, abs=0
    )


def test_key_drivers_match_reference_ridge_regression(spark, data_dir, rated):
    complete_pdf = rated.pivot(
        index=["row_id", "brand"], columns="attribute", values="rating"
    ).dropna()
    y = complete_pdf.pop("is one I would buy again")
    n, n_features = complete_pdf.shape
    design = np.vstack(
        [
            np.column_stack([complete_pdf, np.ones(n)]),
            np.eye(n_features, n_features + 1),
        ]
    )
    *coefficients, intercept = np.linalg.lstsq(
        design, np.concatenate([y, np.zeros(n_features)])
    )[0].tolist()
    expected = [
        (name, coefficient, intercept, n)
        for name, coefficient in zip(complete_pdf.columns, coefficients)
    ]
    assert_rows_equal(queries.brand_key_drivers(spark, data_dir), expected)


def test_perceptual_map_matches_first_two_principal_components(spark, data_dir, rated):
    means_pdf = rated.pivot_table(index="brand", columns="attribute", values="rating")
    centred = (means_pdf - means_pdf.mean()).fillna(0).to_numpy()
    scores = centred @ np.linalg.eigh(centred.T @ centred)[1][:, :-3:-1]
    scores *= np.sign(scores.max(axis=0) + scores.min(axis=0))
    assert_rows_equal(
        queries.brand_perceptual_map(spark, data_dir),
        zip(means_pdf.index, *scores.T.tolist()),
    )


@pytest.mark.parametrize(
    "features", [respondent_models.attribute_means, respondent_models.brand_candidates]
)
def test_response_features_require_no_shuffle(spark, sample_dir, features):
    ratings = Ratings.of(
        load(spark, sample_dir, "survey_responses"),
        load(spark, sample_dir, "survey_mapping"),
    )
    assert "Exchange" not in get_physical_plan(features(ratings))


def test_segments_are_compact_and_converged(spark, data_dir, rated):
    profiles_pdf = rated.pivot_table(
        index="row_id", columns="attribute", values="rating"
    ).dropna()
    actual_pdf = (
        queries.respondent_segments(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    assert (
        actual_pdf.n_ratings.to_dict()
        == rated.groupby("row_id").size()[profiles_pdf.index].to_dict()
    )
    centroids_pdf = profiles_pdf.groupby(actual_pdf.segment).mean()
    assert centroids_pdf.index.tolist() == [1, 2, 3, 4]
    distances = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert actual_pdf.distance.to_numpy() == pytest.approx(
        distances[range(len(actual_pdf)), actual_pdf.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == actual_pdf.segment).mean() >= 0.97
    assert (actual_pdf.distance**2).sum() <= 0.7 * (
        (profiles_pdf - profiles_pdf.mean()) ** 2
    ).to_numpy().sum()


def test_predicted_brand_is_among_rated_brands(spark, data_dir, rated):
    holdout_pdf = rated[rated.exported_at >= CUTOFF]
    candidates = holdout_pdf.groupby("row_id").brand.agg(set)
    labels = (
        holdout_pdf[holdout_pdf.brand == holdout_pdf.preferred_brand]
        .groupby("row_id")
        .brand.first()
    )
    actual_df = queries.preferred_brand_model(spark, data_dir)
    assert "Exchange" not in get_physical_plan(actual_df)
    assert_rows_equal(
        actual_df.drop("predicted_brand"),
        [(i, len(brands), labels.get(i)) for i, brands in candidates.items()],
    )
    assert all(
        row.predicted_brand in candidates[row.row_id] for row in actual_df.collect()
    )


def test_brand_prediction_beats_random_baseline_without_label_leakage(
    spark, sample_dir
):
    ratings = load_ratings(spark, sample_dir)
    predictions_df = respondent_models.predict_preferred_brand(ratings, CUTOFF)
    labelled_pdf = predictions_df.dropna().toPandas()
    assert (labelled_pdf.actual_brand == labelled_pdf.predicted_brand).mean() > (
        1 / labelled_pdf.n_candidates
    ).mean() + 0.15

    masked_df = ratings.responses.withColumn(
        "preferred_brand",
        F.when(F.col("exported_at") < CUTOFF, F.col("preferred_brand")),
    )
    masked_predictions_df = respondent_models.predict_preferred_brand(
        Ratings(masked_df, ratings.questionnaire), CUTOFF
    )
    assert_rows_equal(
        masked_predictions_df.drop("actual_brand"),
        to_sorted_tuples(predictions_df.drop("actual_brand")),
    )


def test_imputes_all_missing_ratings_within_scale(spark, data_dir, rated):
    is_held_out = (rated.attribute == "runs quietly") & (rated.exported_at >= CUTOFF)
    observed, held_out = (
        split_pdf.set_index(["row_id", "brand", "attribute"]).rating.to_dict()
        for split_pdf in (rated[~is_held_out], rated[is_held_out])
    )
    attributes = {key[2] for key in observed}
    missing_keys = {
        (*key[:2], attribute) for key in observed for attribute in attributes
    } - set(observed)
    actual_df = queries.survey_rating_imputation(spark, data_dir)
    assert_rows_equal(
        actual_df.drop("estimate"), [(*key, held_out.get(key)) for key in missing_keys]
    )
    assert all(1 <= row.estimate <= 5 for row in actual_df.collect())


def test_imputation_beats_mean_baseline_without_data_leakage(spark, sample_dir):
    ratings = load_ratings(spark, sample_dir)
    imputed_df = respondent_models.impute_ratings(ratings, "runs quietly", CUTOFF)
    holdout_pdf = imputed_df.dropna().toPandas()
    assert np.sqrt(
        ((holdout_pdf.estimate - holdout_pdf.hidden_rating) ** 2).mean()
    ) < 0.8 * holdout_pdf.hidden_rating.std(ddof=0)

    cells = [
        cell
        for cell in ratings.questionnaire.cells.collect()
        if cell.question in ratings.questionnaire.columns
    ]
    codes = {cell.question for cell in cells if cell.attribute == "runs quietly"}
    codes -= {cell.question for cell in cells if cell.attribute != "runs quietly"}
    reversed_scale = {
        code: F.when(
            F.col("exported_at") >= CUTOFF,
            F.translate(as_column(code), "12345", "54321"),
        ).otherwise(as_column(code))
        for code in codes
    }
    altered_ratings = Ratings(
        ratings.responses.withColumns(reversed_scale), ratings.questionnaire
    )
    altered_imputed_df = respondent_models.impute_ratings(
        altered_ratings, "runs quietly", CUTOFF
    )
    assert_rows_equal(
        altered_imputed_df.drop("hidden_rating"),
        to_sorted_tuples(imputed_df.drop("hidden_rating")),
    )
