"""Tests for the rating model: known values, holdout accuracy on synthetic preferences, and updates."""

import math
from dataclasses import replace

import numpy as np
import pytest
from cartreel.operators.rating_model import FACTORS_SCHEMA, ModelSettings, RatingModel
from cartreel.operators.training import fit_biases, fit_rating_model
from cartreel.session import TASK_ENTRIES_KEY, clone_session
from tests.films import make_synthetic_ratings
from tests.support import assert_same_rows, make_df, tuples

CUTOFF = "2024-10-01"
SMALL_RATINGS = [
    (1, 101, 5.0),
    (1, 102, 3.0),
    (2, 101, 4.0),
    (2, 103, 0.5),
    (3, 102, 2.5),
]
INVALID_RATINGS = [
    (None, 101, 5.0),
    (1, None, 5.0),
    (4, 104, None),
    (4, 104, math.nan),
    (4, 1, math.inf),
]
SYNTHETIC_RATINGS = make_synthetic_ratings()


@pytest.fixture(scope="module")
def planted(spark):
    return make_df(spark, SYNTHETIC_RATINGS + INVALID_RATINGS, "ratings")


def test_damped_biases_and_cold_start_fallback(spark):
    model = fit_biases(make_df(spark, SMALL_RATINGS + INVALID_RATINGS, "ratings"))
    assert model.mean == 3.0
    item_biases = [(101, 0.111111), (102, -0.018519), (103, -0.096154)]
    user_biases = [(1, 0.158951), (2, -0.126246), (3, -0.043771)]
    assert_same_rows(model.rows().select("id", "bias"), item_biases + user_biases, 1e-6)
    expected = [
        (1, 101, 3.270062),
        (9, 101, 3.111111),
        (None, 101, 3.111111),
        (None, None, 3.0),
    ]
    pairs_df = make_df(spark, [row[:2] for row in expected * 2], "score_pairs")
    assert_same_rows(
        model.predict(pairs_df).select("user_id", "item_id", "est"), expected * 2, 1e-6
    )


def test_bias_passes_alternate_item_and_user_updates(any_spark):
    ratings = SMALL_RATINGS + SMALL_RATINGS[:1]
    mean = np.mean([rating for *_, rating in ratings])
    user_biases = dict.fromkeys((1, 2, 3), 0.0)
    item_biases = {}
    for _ in range(3):
        for item in (101, 102, 103):
            residuals = [r - mean - user_biases[u] for u, i, r in ratings if i == item]
            item_biases[item] = sum(residuals) / (25 + len(residuals))
        for user in user_biases:
            residuals = [r - mean - item_biases[i] for u, i, r in ratings if u == user]
            user_biases[user] = sum(residuals) / (10 + len(residuals))
    model = fit_biases(
        make_df(any_spark, ratings, "ratings"), ModelSettings(bias_passes=3)
    )
    assert_same_rows(
        model.rows().select("id", "bias"), list((user_biases | item_biases).items())
    )


def test_reloaded_model_returns_clipped_predictions(spark, tmp_path):
    users_df = make_df(spark, [(1, 1, 0.5, [1.0, 2.0])], FACTORS_SCHEMA)
    item_factors = {7: [0.5, -0.5], 8: [9.0, 0.0], 9: [-9.0, 0.0]}
    items_df = make_df(
        spark,
        [(item, 1, 0.25, vector) for item, vector in item_factors.items()],
        FACTORS_SCHEMA,
    )
    RatingModel(3.0, users_df, items_df, ModelSettings(rank=2)).save(str(tmp_path))
    model = RatingModel.load(spark, str(tmp_path))
    pairs_df = make_df(spark, [(1, 7), (1, 8), (1, 9), (1, 6), (2, 8)], "score_pairs")
    actual = model.predict(pairs_df).select(
        "item_id", "known_user", "known_item", "interaction", "est"
    )
    expected_known = [
        (7, True, True, -0.5, 3.25),
        (8, True, True, 9.0, 5.0),
        (9, True, True, -9.0, 1.0),
    ]
    assert_same_rows(
        actual,
        [*expected_known, (6, True, False, 0.0, 3.5), (8, False, True, 0.0, 3.25)],
    )


def test_model_without_valid_ratings_is_empty_and_predicts_default(spark):
    model = fit_rating_model(make_df(spark, INVALID_RATINGS, "ratings"))
    assert model.mean is None and model.rows().isEmpty()
    assert tuples(
        model.predict(make_df(spark, [(1, 1)], "score_pairs")).select("est")
    ) == [(3.0,)]


@pytest.mark.parametrize("joint", [False, True])
def test_factors_stay_finite_with_extreme_outlier(spark, joint):
    ratings_df = make_df(spark, [*SMALL_RATINGS, (1, 103, 1e200)], "ratings")
    model = fit_rating_model(ratings_df, ModelSettings(joint=joint))
    assert np.isfinite(tuples(model.rows().select("factors"))).all()


def test_item_factors_match_least_squares_solution_under_skew(spark):
    small_task_conf = {
        TASK_ENTRIES_KEY: "150",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    session = clone_session(spark, small_task_conf)
    ratings = (
        SYNTHETIC_RATINGS
        + [(user, item, 1.0, None) for user, item, *_ in SYNTHETIC_RATINGS[::7]] * 3
    )
    model = fit_rating_model(make_df(session, ratings, "ratings"))
    model_params = {row[:2]: row[4:] for row in tuples(model.rows())}
    for item in {row[1] for row in ratings}:
        (bias, factors), item_ratings = model_params["item", item], [
            row for row in ratings if row[1] == item
        ]
        x = np.array([model_params["user", user][1] for user, *_ in item_ratings])
        y = [
            rating - model.mean - bias - model_params["user", user][0]
            for user, _, rating, _ in item_ratings
        ]
        penalty = (
            model.settings.regularization
            * len(item_ratings)
            * np.eye(model.settings.rank)
        )
        np.testing.assert_allclose(
            factors, np.linalg.solve(x.T @ x + penalty, x.T @ y), atol=1e-9
        )
