"""Tests for distributed alternating least squares (ALS) against a dense NumPy reference."""

from dataclasses import replace

import numpy as np
import pytest

from cartreel.kernels.factor_blocks import (
    Packet,
    PacketType,
    packets_from_table,
    packets_to_table,
)
from cartreel.kernels.objectives import DampedBiases, JointBiases, ImplicitFeedback
from cartreel.operators import factorization
from cartreel.operators.rating_model import ENTITY_KINDS, ModelSettings
from cartreel.operators.training import (
    FitSpec,
    fit_biases,
    fit_rating_model,
    fit_models,
)
from cartreel.session import TASK_ENTRIES_KEY, clone_session
from tests.films import make_synthetic_ratings
from tests.support import assert_same_rows, make_df, tuples

SYNTHETIC_RATINGS = [row[:3] for row in make_synthetic_ratings()]

# Some user-item pairs are duplicated, and one pair accounts for a third of all ratings.
RATINGS_WITH_DUPLICATES = (
    SYNTHETIC_RATINGS
    + [(*row[:2], 1.0) for row in SYNTHETIC_RATINGS[::7]] * 3
    + SYNTHETIC_RATINGS[:1] * 2200
)


def with_block_size(spark, block_size: int, width: int = 9):
    """Return a session with ``block_size`` ratings per block; ids with over half that count as skewed."""
    return clone_session(spark, {TASK_ENTRIES_KEY: str(block_size * width // 8)})


def compute_joint_losses(model_rows, ratings, regularization=0.02):
    """Return the model's loss and the minimum losses from refitting only users or only items."""
    mean = model_rows[0][3]
    vectors = {row[:2]: np.array([row[4], *row[5]]) for row in model_rows}
    ids = np.array([rating[:2] for rating in ratings]).T
    centered = np.array([rating[2] for rating in ratings]) - mean
    users, items = (
        np.array([vectors[kind, i] for i in side_ids])
        for kind, side_ids in zip(ENTITY_KINDS, ids)
    )

    def compute_loss(left, right):
        errors = (
            centered
            - left[:, 0]
            - right[:, 0]
            - (left[:, 1:] * right[:, 1:]).sum(axis=1)
        )
        return errors @ errors + regularization * ((left**2).sum() + (right**2).sum())

    def compute_refit_loss(fixed, refit_ids):
        solution = np.empty_like(fixed)
        features = np.column_stack([np.ones(len(fixed)), fixed[:, 1:]])
        for mask in (refit_ids == i for i in np.unique(refit_ids)):
            x = features[mask]
            penalty = regularization * mask.sum() * np.eye(features.shape[1])
            solution[mask] = np.linalg.solve(
                x.T @ x + penalty, x.T @ (centered - fixed[:, 0])[mask]
            )
        return compute_loss(solution, fixed)

    return (
        compute_loss(users, items),
        compute_refit_loss(items, ids[0]),
        compute_refit_loss(users, ids[1]),
    )


@pytest.fixture(scope="module")
def whole(spark):
    return fit_rating_model(make_df(spark, RATINGS_WITH_DUPLICATES, "ratings"))


def test_fit_matches_dense_als_with_duplicate_ratings(spark, whole):
    *id_columns, ratings = zip(*RATINGS_WITH_DUPLICATES)
    ids, codes = zip(*(np.unique(column, return_inverse=True) for column in id_columns))
    centered = np.array(ratings) - whole.mean
    settings = whole.settings
    initial_factors = ImplicitFeedback(
        rank=settings.rank, regularization=0, seed=settings.seed
    ).start(ids[1])
    biases = [None, np.zeros(len(initial_factors))]
    factors = [None, initial_factors]
    for side in (0, 1) * settings.iterations:
        side_idx, other_idx, counts = (
            codes[side],
            codes[1 - side],
            np.bincount(codes[side]),
        )
        residuals = centered - biases[1][other_idx] if side == 0 else centered
        biases[side] = np.bincount(side_idx, residuals) / (
            counts + settings.damping(ENTITY_KINDS[side])
        )
        x, y = (
            factors[1 - side][other_idx],
            centered - biases[side][side_idx] - biases[1 - side][other_idx],
        )
        penalty = settings.regularization * np.eye(settings.rank)
        systems = (
            (x[side_idx == i], y[side_idx == i], n) for i, n in enumerate(counts)
        )
        solutions = [
            np.linalg.solve(x.T @ x + n * penalty, x.T @ y) for x, y, n in systems
        ]
        factors[side] = np.array(solutions)
    expected = [
        (kind, *(value.tolist() for value in row))
        for side, kind in enumerate(ENTITY_KINDS)
        for row in zip(ids[side], np.bincount(codes[side]), biases[side], factors[side])
    ]
    assert_same_rows(whole.rows().drop("mean"), expected, 1e-7)


@pytest.mark.parametrize("cells", [200, 50])
def test_model_is_independent_of_skew_threshold(spark, whole, monkeypatch, cells):
    monkeypatch.setattr(factorization, "_LEAST_FAN_IN", 40)
    monkeypatch.setattr("cartreel.operators.tiles._TASKS_PER_CORE", 1)
    small_block_model = fit_rating_model(
        make_df(with_block_size(spark, cells), RATINGS_WITH_DUPLICATES, "ratings")
    )
    assert_same_rows(small_block_model.rows(), whole.rows(), 1e-7)


def test_skewed_id_is_spread_across_blocks(spark):
    session = with_block_size(spark, 200)
    objective = ImplicitFeedback(rank=9, regularization=1, seed=0)
    ratings_df = session.range(6000).selectExpr(
        "id as user_id",
        "if(id % 3 = 0, -1, id % 500) item_id",
        "1D weight",
        "1D value",
        "0 fold",
    )
    blocks = factorization._RatingBlocks.of(ratings_df, 6000, [objective])
    payload_sizes_df = blocks.stored.selectExpr(
        "side", "block", "length(payload) as bytes"
    )
    block_sizes = [
        size
        for *_, size in tuples(payload_sizes_df.groupBy("side", "block").sum("bytes"))
    ]
    assert len(block_sizes) == 60 and max(block_sizes) < 2 * np.mean(block_sizes)


def test_implicit_feedback_treats_missing_pairs_as_zero(spark):
    rng = np.random.default_rng(0)
    objective = ImplicitFeedback(rank=3, regularization=0.1, seed=1)
    weights = rng.random((40, 12)) * (rng.random((40, 12)) < 0.4)
    weights[:, 0] = 2.0
    rows = [(u, i, w, 1 + 1 / w, 0) for (u, i), w in np.ndenumerate(weights) if w]
    schema = "user_id bigint, item_id bigint, weight double, value double, fold int"
    interactions_df = make_df(with_block_size(spark, 60, width=3), rows, schema)
    factors = [None, objective.start(np.arange(12))]
    for side in (0, 1) * 2:
        y = factors[1 - side]
        factors[side] = np.array(
            [
                np.linalg.solve(
                    y.T * (1 + w) @ y + 0.1 * w.sum() * np.eye(3), y.T @ (w + (w > 0))
                )
                for w in (weights.T if side else weights)
            ]
        )
    for actual, expected in zip(
        factorization.factorize(interactions_df, len(rows), [objective], 2), factors
    ):
        assert_same_rows(
            actual.select("id", "factors"), list(enumerate(expected.tolist()))
        )


def test_multiple_fits_share_one_shuffle_per_half_step(spark):
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    ratings_df = session.range(99).selectExpr(
        "id as user_id",
        "id % 7 as item_id",
        "1D as weight",
        "1D as value",
        "int(id % 5) as fold",
    )
    objective = DampedBiases(
        rank=2, regularization=1, seed=0, user_damping=1, item_damping=1
    )
    blocks = factorization._RatingBlocks.of(
        ratings_df, 99, [replace(objective, held_out=f) for f in range(5)]
    )
    blocks = replace(blocks, count=3)
    plan = (
        blocks.iterate(blocks.start(), 4)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    # The stored user and item blocks are each shuffled once and reused across iterations.
    assert plan.count("- Exchange") == 2 * 4 + 2


def test_extra_bias_passes_match_bias_only_model(spark):
    ratings_df = make_df(spark, SYNTHETIC_RATINGS, "ratings")
    settings = ModelSettings(iterations=1, bias_passes=3)
    models = fit_models(
        ratings_df, [FitSpec(settings), FitSpec(replace(settings, rank=0))]
    )
    for fit_index in range(2):
        actual = models.model(fit_index).rows().drop("factors")
        assert_same_rows(
            actual, fit_biases(ratings_df, settings).rows().drop("factors")
        )


def test_joint_fit_converges_within_tolerance(spark):
    settings = ModelSettings(rank=30, regularization=0.02, iterations=3, joint=True)
    ratings_df = make_df(
        with_block_size(spark, 2000, width=31), RATINGS_WITH_DUPLICATES, "ratings"
    )
    loss, *refit_losses = compute_joint_losses(
        tuples(fit_rating_model(ratings_df, settings).rows()), RATINGS_WITH_DUPLICATES
    )
    assert loss * (1 - settings.tolerance) <= min(refit_losses) <= loss


@pytest.mark.parametrize("unit", [1.0, 50.0])
def test_dual_solution_matches_normal_equations(unit):
    objective = JointBiases(rank=9, regularization=0.02, seed=0, unit=unit)
    rows = np.random.default_rng(0).normal(size=(6, 4, 12))
    rows[0], rows[1, 2:] = 0, 0
    primal = objective.solve("user", rows.mT @ rows, None)
    for actual, expected in zip(objective.solve_rows("user", rows, None), primal):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_packet_deserialization_is_zero_copy():
    vectors = np.arange(12.0).reshape(3, 4)
    empty_ids = np.zeros(0, np.int64)
    table = packets_to_table(
        Packet(0, 2 - row, PacketType.VECTORS, empty_ids, vectors[row])
        for row in range(3)
    )
    payloads = [
        packet.payload for packet in packets_from_table(table[1:])[PacketType.VECTORS]
    ]
    assert np.array_equal(payloads, vectors[:0:-1])
    arrow_buffer = np.frombuffer(table["payload"].chunk(0).buffers()[2], np.uint8)
    assert all(np.shares_memory(payload, arrow_buffer) for payload in payloads)
    assert not any(packets_from_table(packets_to_table([])).values())
