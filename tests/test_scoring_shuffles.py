"""Shuffle volume of joins against large rating models. Ratings and candidates are synthetic."""

import numpy as np
import pytest

from cartreel.operators import requests
from cartreel.operators.rating_model import ModelSettings, RatingModel
from cartreel.operators.training import DEFAULT_INERTIA, continue_training
from cartreel.session import BROADCAST_BYTES_KEY, clone_session
from cartreel.sources.scratch import materialize
from tests.shuffles import recorded_shuffles
from tests.support import assert_same_rows, make_df, tuples

SETTINGS = ModelSettings(rank=2)


@pytest.fixture
def large(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return clone_session(spark, settings | {BROADCAST_BYTES_KEY: "-1"})


def side(session, count=30):
    exprs = (
        "id",
        "1L n_ratings",
        "sin(id) / 4 bias",
        "array(cos(id), sin(3 * id)) factors",
    )
    return materialize(session.range(count).selectExpr(*exprs))


def test_factors_are_not_shuffled_once_per_candidate(spark, large):
    def run_rerank(session, rerank_fn):
        request_cols = (
            "id request_id",
            "nullif(id % 40, 0) user_id",
            "nullif(id % 4, 0) seed_id",
        )
        candidate_cols = (
            "id % 4 seed_id",
            "int(id div 4) + 1 text_rank",
            "id catalog_id",
            "id % 35 item_id",
        )
        metadata_cols = "'' title", "1D vote_count", "1D vote_average", "2000 year"
        requests_df = materialize(session.range(200).selectExpr(*request_cols))
        candidates_df = materialize(
            session.range(100).selectExpr(*candidate_cols, *metadata_cols)
        )
        return materialize(
            rerank_fn(
                requests_df,
                candidates_df,
                RatingModel(3.0, *[side(session)] * 2, SETTINGS),
            )
        )

    def rerank_naive(requests_df, candidates_df, model):
        return requests.rerank(requests_df.join(candidates_df, "seed_id"), model)

    with recorded_shuffles(large) as shuffles:
        actual = run_rerank(large, requests.rerank_pools)
    assert_same_rows(actual, run_rerank(spark, rerank_naive))
    assert (
        0
        < sum(shuffle.rows for shuffle in shuffles if "user_factors" in shuffle.columns)
        < 400
    )


def test_continued_training_avoids_per_id_matrix_shuffle_and_preaggregates_skewed_ids(
    large,
):
    large.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    large.conf.set(BROADCAST_BYTES_KEY, "1000000")
    settings, count = ModelSettings(rank=12), 300
    factors_expr = "transform(sequence(1, 12), place -> sin(place * id)) factors"
    factors_df = materialize(
        side(large, count).selectExpr("id", "n_ratings", "bias", factors_expr)
    )
    initial_params = {row[0]: np.array([row[2], *row[3]]) for row in tuples(factors_df)}
    skewed_rows = [(0, n % count, n % 5 + 1.0) for n in range(3000)]
    ratings = make_df(
        large, skewed_rows + [(n, n, 4.0) for n in range(1, count)], "ratings"
    ).coalesce(1)
    with recorded_shuffles(large) as shuffles:
        model = continue_training(
            RatingModel(3.0, factors_df, factors_df, settings), ratings
        )
    assert max(shuffle.size / shuffle.rows for shuffle in shuffles) < 200
    assert (
        min(shuffle.rows for shuffle in shuffles if "row" in shuffle.columns)
        < len(skewed_rows) / 3
    )

    item_params = np.array([initial_params[item] for _, item, _ in skewed_rows])
    x = np.column_stack([np.ones(len(skewed_rows)), item_params[:, 1:]])
    y = np.array([rating for *_, rating in skewed_rows]) - 3.0 - item_params[:, 0]
    prior_weights = np.array([settings.user_damping + 1, *[DEFAULT_INERTIA] * 12])
    l2_penalty = np.array([0, *[settings.regularization * len(skewed_rows)] * 12])
    solution = np.linalg.solve(
        x.T @ x + np.diag(prior_weights + l2_penalty),
        x.T @ y + prior_weights * initial_params[0],
    ).tolist()
    assert_same_rows(
        model.users.filter("id = 0"),
        [(0, len(skewed_rows) + 1, solution[0], solution[1:])],
    )
