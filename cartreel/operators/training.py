"""Train the rating model and update it incrementally.

Multiple models, such as cross-validation folds, can be fitted in the same passes over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    zeroifnull,
)

from cartreel.functions.arrays import dot, zeros
from cartreel.kernels.equations import SAMPLES, added_up, condensed
from cartreel.kernels.layout import from_matrix
from cartreel.kernels.objectives import DampedBiases, JointBiases, Objective
from cartreel.operators.factorization import factorize
from cartreel.operators.joins import lookup, repeated_lookup
from cartreel.operators.rating_model import (
    ENTITY_KINDS,
    RATING_KEY,
    FACTORS_SCHEMA,
    ModelSettings,
    RatingModel,
    filter_valid_ratings,
)
from cartreel.sources.scratch import materialize

# Regularization weight, per prior rating, toward an id's current factors in incremental training.
DEFAULT_INERTIA = 0.5

# The largest mean absolute rating that the regularization penalties are calibrated for.
_BASE_RATING_MAGNITUDE = 5.0


class FitSpec(NamedTuple):
    """Settings for one model, and the fold to hold out from its training data."""

    settings: ModelSettings
    held_out: int | None = None


@dataclass(frozen=True)
class FittedModels:
    """Models fitted together. The stored user and item tables are keyed by ``fit`` and ``id``."""

    fits: Sequence[FitSpec]
    means: Sequence[float | None]
    sides: Sequence[DataFrame]

    def model(self, index: int) -> RatingModel:
        sides = (side.filter(col("fit") == index).drop("fit") for side in self.sides)
        return RatingModel(self.means[index], *sides, self.fits[index].settings)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``est`` and ``bias_est`` to each pair, using the model selected by its ``fit``.

        Both are clipped to the first model's rating scale. Terms for unknown ids default to 0.
        """
        baselines = [
            fit.settings.baseline(mean) for fit, mean in zip(self.fits, self.means)
        ]
        bias_est = lit(baselines)[col("fit")]
        clip = self.fits[0].settings.clip
        for kind, side in zip(ENTITY_KINDS, self.sides):
            params = side.selectExpr(
                "fit", f"id {kind}_id", f"bias {kind}_bias", f"factors {kind}"
            )
            pairs = lookup(pairs, params, ["fit", f"{kind}_id"], "left")
            bias_est += zeroifnull(f"{kind}_bias")
        interaction = zeroifnull(dot(*map(col, ENTITY_KINDS)))
        predictions = pairs.withColumns(
            {"bias_est": bias_est, "est": bias_est + interaction}
        ).drop(*ENTITY_KINDS)
        return predictions.withColumns(
            {name: clip(col(name)) for name in ("bias_est", "est")}
        )


def fit_biases(
    ratings: DataFrame, settings: ModelSettings = ModelSettings()
) -> RatingModel:
    """Fit a bias-only model with no latent factors."""
    totals = filter_valid_ratings(ratings).selectExpr(
        *RATING_KEY, "1L as n", "rating as total"
    )
    mean, users, items = _compute_biases(totals, settings)
    sides = (
        side.withColumn("factors", zeros(0)) for side in (materialize(users), items)
    )
    return RatingModel(mean, *sides, replace(settings, rank=0, joint=False))


def fit_rating_model(
    ratings: DataFrame, settings: ModelSettings = ModelSettings()
) -> RatingModel:
    """Fit a model on all valid ratings. The result is deterministic up to rounding error."""
    return fit_models(ratings, [FitSpec(settings)]).model(0)


def fit_models(
    ratings: DataFrame, fits: Sequence[FitSpec], fold: Column | None = None
) -> FittedModels:
    """Fit several models using shared shuffles, with the same results as fitting each separately.

    ``fold`` is a low-cardinality expression of the user and item. Repeated ratings of the same pair
    all count. All models run for the largest number of iterations that any of them needs.
    """
    valid_ratings = filter_valid_ratings(ratings).withColumn(
        "fold", lit(0) if fold is None else fold
    )
    aggregates = count("*"), F.sum("rating"), F.sum(F.abs("rating"))
    fold_totals = {
        fold_id: totals
        for fold_id, *totals in valid_ratings.groupBy("fold").agg(*aggregates).collect()
    }
    means, objectives = [], []
    for fit in fits:
        train_totals = [
            totals for fold_id, totals in fold_totals.items() if fold_id != fit.held_out
        ]
        n, total, abs_total = map(sum, zip((0, 0.0, 0.0), *train_totals))
        means.append(total / n if n else None)
        objectives.append(
            _build_objective(fit, means[-1] or 0.0, abs_total / max(n, 1))
        )

    cells = valid_ratings.groupBy(*RATING_KEY, "fold").agg(
        count("*").cast("double").alias("weight"), avg("rating").alias("value")
    )
    all_settings = [fit.settings for fit in fits]
    num_ratings = sum(n for n, *_ in fold_totals.values())
    # Each bias pass uses one iteration, and the first starts without item biases.
    iterations = max(
        max(settings.iterations - 1, 1) + settings.bias_passes
        for settings in all_settings
    )
    tolerance = min(
        (settings.tolerance for settings in all_settings if settings.joint),
        default=None,
    )
    sides = [
        side.selectExpr(
            "fit", "id", "bigint(rint(weight)) as n_ratings", "bias", "factors"
        )
        for side in factorize(cells, num_ratings, objectives, iterations, tolerance)
    ]
    return FittedModels(fits, means, sides)


def _build_objective(fit: FitSpec, mean: float, mean_abs_rating: float) -> Objective:
    """Build the objective, rescaling large ratings so that regularization stays proportionate."""
    settings = fit.settings
    common_kwargs = {
        "rank": settings.rank,
        "regularization": settings.regularization,
        "seed": settings.seed,
        "held_out": fit.held_out,
        "mean": mean,
        "unit": max(mean_abs_rating / _BASE_RATING_MAGNITUDE, 1.0),
    }
    if settings.joint:
        return JointBiases(**common_kwargs)
    damping_kwargs = {
        f"{kind}_damping": settings.damping(kind) for kind in ENTITY_KINDS
    }
    return DampedBiases(passes=settings.bias_passes, **damping_kwargs, **common_kwargs)


def _compute_biases(
    totals: DataFrame, settings: ModelSettings
) -> tuple[float, DataFrame, DataFrame]:
    """Return the global mean, user biases and item biases. Each pass fits items, then users."""
    item_totals = materialize(
        totals.groupBy("item_id").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
    )
    mean = item_totals.agg(F.sum("total") / F.sum("n")).first()[0]
    n = col("n")
    residual = col("total") - n * lit(mean)

    def compute_damped_biases(df: DataFrame, kind: str) -> DataFrame:
        """Compute one side's biases from rows joined with the other side's ``bias``."""
        bias = F.sum(residual - n * col("bias")) / (F.sum(n) + settings.damping(kind))
        return df.groupBy(f"{kind}_id").agg(
            F.sum(n).alias("n_ratings"), bias.alias("bias")
        )

    initial_bias = (residual / (n + settings.item_damping)).alias("bias")
    items = item_totals.select("item_id", n.alias("n_ratings"), initial_bias)
    users = compute_damped_biases(lookup(totals, items, ["item_id"]), "user")
    if settings.bias_passes > 1:
        users = materialize(users)
        with (
            repeated_lookup(totals, users, ["user_id"]) as join_users,
            repeated_lookup(totals, items, ["item_id"]) as join_items,
        ):
            for remaining in reversed(range(settings.bias_passes - 1)):
                items = compute_damped_biases(join_users(users), "item")
                items = items if remaining else materialize(items)
                users = materialize(compute_damped_biases(join_items(items), "user"))
    return (
        mean,
        users.withColumnRenamed("user_id", "id"),
        items.withColumnRenamed("item_id", "id"),
    )


def fold_in_users(model: RatingModel, ratings: DataFrame) -> RatingModel:
    """Add new users, each fitted to their own ratings, without changing existing parameters."""
    new_users = _refit_side(
        model, filter_unknown_user_ratings(model, ratings), "user", DEFAULT_INERTIA
    )
    return replace(model, users=model.users.unionByName(new_users))


def filter_unknown_user_ratings(model: RatingModel, ratings: DataFrame) -> DataFrame:
    """Return the valid ratings of users who are not in the model."""
    known_users = model.users.select(col("id").alias("user_id"))
    return lookup(filter_valid_ratings(ratings), known_users, ["user_id"], "left_anti")


def continue_training(
    model: RatingModel, ratings: DataFrame, inertia: float = DEFAULT_INERTIA
) -> RatingModel:
    """Update the model from new ratings only, warm-starting from its current parameters.

    Runs one least-squares step for the users in ``ratings``, then one for the items. Prior ratings
    are not read; instead, parameters are regularized toward their current values in proportion to
    the prior rating count. The global mean and ids without new ratings are unchanged, which keeps
    recommendations stable.
    """
    for kind in ("user", "item"):
        updated = _refit_side(model, filter_valid_ratings(ratings), kind, inertia)
        unchanged = model.side(kind).join(updated, "id", "left_anti")
        model = replace(
            model, **{f"{kind}s": materialize(unchanged.unionByName(updated))}
        )
    return model


def _refit_side(
    model: RatingModel, valid_ratings: DataFrame, kind: str, inertia: float
) -> DataFrame:
    """Refit and materialize one side's ids in ``valid_ratings``, holding the other side fixed.

    Most ids have fewer new ratings than unknowns, so ratings are shuffled as rows rather than as
    matrices. Rows for ids with many ratings are pre-aggregated before the shuffle.
    """
    settings = model.settings
    other_kind = "item" if kind == "user" else "user"
    num_params = settings.rank + 1
    regularization = settings.regularization
    damping = settings.damping(kind)

    def build_row(first: Column, factors_col: str, last: Column) -> Column:
        factors = coalesce(factors_col, zeros(settings.rank))
        return concat(array(first), factors, array(last)).alias("row")

    target = col("rating") - model.baseline - col(f"{other_kind}_bias")
    samples = model.attach(
        valid_ratings.select(*RATING_KEY, "rating"), other_kind
    ).select(
        col(f"{kind}_id").cast("long").alias("id"),
        lit(1).cast("long").alias("n"),
        build_row(lit(1.0), f"{other_kind}_factors", target),
    )
    priors = model.side(kind).select(
        "id", "n_ratings", build_row(col("bias"), "factors", lit(0.0))
    )
    partitioned = (
        samples.sortWithinPartitions("id")
        .mapInArrow(condensed, SAMPLES)
        .withColumn("anchor", lit(False))
        .union(priors.withColumn("anchor", lit(True)))
        .repartition("id")
        .sortWithinPartitions("id")
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_bias = np.arange(num_params) == 0
        for ids, n_new, normal_equations, n_old, prior_params in added_up(
            batches, num_params
        ):
            prior_weight = np.where(
                is_bias, damping + n_old[:, None], inertia * n_old[:, None]
            )
            l2_penalty = np.where(is_bias, 0.0, regularization * n_new[:, None])
            lhs = normal_equations[:, :, :num_params] + (prior_weight + l2_penalty)[
                :, :, None
            ] * np.eye(num_params)
            rhs = normal_equations[:, :, num_params] + prior_weight * prior_params
            solution = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
            yield pa.record_batch(
                {
                    "id": ids,
                    "n_ratings": n_new + n_old,
                    "bias": solution[:, 0],
                    "factors": from_matrix(solution[:, 1:]),
                }
            )

    return materialize(partitioned.mapInArrow(solve, FACTORS_SCHEMA))
