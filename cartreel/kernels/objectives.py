"""Objectives and batched solvers for one half-step of alternating least squares (ALS).

Each user or item id has a parameter *vector*. Each of its interactions contributes a row
``[1, value, *vector]``, using the vector of the id on the other side and scaled by the square root
of the interaction's weight. The summed outer products of those rows are the id's *moments*. They
contain its normal equations and are additive across any partitioning of its interactions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np

# Offsets of the constant, the value and the start of the vector within a row.
ONE, VALUE, VECTOR = range(3)

# Keeps the system nonsingular for ids with few interactions, whatever the regularization.
_MIN_PENALTY = 1e-9


class Solution(NamedTuple):
    """The optimal vectors and each id's contribution to the loss, if the objective defines one."""

    vectors: np.ndarray
    losses: np.ndarray | float = 0.0


def compute_moments(rows: np.ndarray) -> np.ndarray:
    return rows.mT @ rows


@dataclass(frozen=True, kw_only=True)
class Objective(ABC):
    """A model to fit on all interactions outside the ``held_out`` fold.

    Values are centered on ``mean`` and scaled by ``unit``. The penalty on an id's factors is
    ``regularization`` times the total weight of its interactions (Zhou et al., 2008).
    """

    rank: int
    regularization: float
    seed: int
    held_out: int | None = None
    mean: float = 0.0
    unit: float = 1.0

    # Whether unobserved pairs also contribute, through the Gram matrix of the other side's vectors.
    needs_gram: ClassVar[bool] = False

    @property
    def width(self) -> int:
        """The length of a parameter vector: any biases, followed by the factors."""
        return self.rank + 1

    def start(self, ids: np.ndarray) -> np.ndarray:
        """Initialize zero biases and unit-norm factors that depend only on the id and the seed."""
        id_seeds = _splitmix64(
            _splitmix64(ids.view(np.uint64)) + np.uint64(self.seed % 2**64)
        )
        samples = (
            _splitmix64(id_seeds[:, None] + np.arange(self.rank, dtype=np.uint64))
            / 2.0**64
            - 0.5
        )
        factors = samples / np.linalg.norm(samples, axis=1, keepdims=True)
        return np.hstack([np.zeros((len(ids), self.width - self.rank)), factors])

    @abstractmethod
    def solve(self, side: str, moments: np.ndarray, gram: np.ndarray) -> Solution:
        """Solve for the vectors of a batch of users or items from their moments."""

    def solve_rows(self, side: str, rows: np.ndarray, gram: np.ndarray) -> Solution:
        """Like ``solve``, for ids whose rows are all available locally."""
        return self.solve(side, compute_moments(rows), gram)

    def finish(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split vectors into biases and factors, rescaled to the original value scale."""
        biases, factors = np.hsplit(vectors, [self.width - self.rank])
        return biases[:, -1:].sum(axis=1) * self.unit, factors * np.sqrt(self.unit)


@dataclass(frozen=True, kw_only=True)
class DampedBiases(Objective):
    """Fit biases as damped means, independent of the factors, and fit factors to the residuals.

    Each of the ``passes`` fits item biases against the previous pass's user biases, then user
    biases against the new item biases. A vector stores every pass's bias, so they never drift.
    """

    user_damping: float
    item_damping: float
    passes: int = 1

    @property
    def width(self) -> int:
        return self.rank + self.passes

    def solve(self, side: str, moments: np.ndarray, gram: np.ndarray) -> Solution:
        sums = moments[:, ONE]
        factor_start = VECTOR + self.passes
        other_bias_sums = sums[:, VECTOR:factor_start]
        damping = self.user_damping
        if side == "item":
            other_bias_sums = np.pad(other_bias_sums[:, :-1], ((0, 0), (1, 0)))
            damping = self.item_damping
        weights = np.where(sums[:, ONE] > 0, sums[:, ONE], 1)[:, None]
        biases = (sums[:, VALUE, None] - other_bias_sums) / (weights + damping)
        products = moments[:, factor_start:]
        final_bias = biases[:, -1:]
        rhs = (
            products[..., VALUE]
            - products[..., factor_start - 1]
            - final_bias * products[..., ONE]
        )
        factors = _solve_ridge(
            products[..., factor_start:], rhs, weights * self.regularization
        )
        return Solution(np.hstack([biases, factors]))


@dataclass(frozen=True, kw_only=True)
class JointBiases(Objective):
    """Fit biases and factors jointly under one loss and penalty (Koren, Bell and Volinsky, 2009).

    The bias is treated as an extra factor paired with a constant 1 on the other side. The loss is
    invariant to ``unit``, which only prevents overflow when squaring very large values.
    """

    @property
    def _penalties(self) -> np.ndarray:
        penalties = (
            np.append(1.0, np.full(self.rank, 1 / self.unit)) * self.regularization
        )
        return np.maximum(penalties, _MIN_PENALTY)

    @property
    def _inputs(self) -> np.ndarray:
        """The indices of the regression features within a row."""
        return np.append(ONE, VECTOR + 1 + np.arange(self.rank))

    def solve(self, side: str, moments: np.ndarray, gram: np.ndarray) -> Solution:
        target_moments = moments[:, VALUE] - moments[:, VECTOR]
        lhs = moments[:, self._inputs[:, None], self._inputs]
        rhs = target_moments[:, self._inputs]
        vectors = _solve_ridge(lhs, rhs, moments[:, ONE, ONE, None] * self._penalties)
        other_penalty = (
            np.diagonal(moments, axis1=1, axis2=2)[:, VECTOR:] @ self._penalties
        )
        ridge_loss = (
            target_moments[:, VALUE]
            - target_moments[:, VECTOR]
            - (vectors * rhs).sum(axis=1)
        )
        return Solution(vectors, ridge_loss + other_penalty)

    def solve_rows(self, side: str, rows: np.ndarray, gram: np.ndarray) -> Solution:
        """Solve the dual system, with one unknown per interaction, when it is the smaller one."""
        if rows.shape[1] >= self.width:
            return super().solve_rows(side, rows, gram)
        scales = self._penalties**-0.5
        targets = rows[..., VALUE] - rows[..., VECTOR]
        features = rows[..., VECTOR:] * scales
        features[..., 0] = rows[..., ONE] * scales[0]
        sum_squares = np.einsum("icv,icv->iv", rows, rows)
        duals = _solve_ridge(features @ features.mT, targets, sum_squares[:, ONE, None])
        ridge_loss = sum_squares[:, ONE] * (duals * targets).sum(axis=1)
        vectors = (duals[:, None] @ features)[:, 0] * scales
        return Solution(vectors, ridge_loss + sum_squares[:, VECTOR:] @ self._penalties)


@dataclass(frozen=True, kw_only=True)
class ImplicitFeedback(Objective):
    """Fit factors only, with every pair also counted once as a 0 (Hu, Koren and Volinsky, 2008)."""

    needs_gram: ClassVar[bool] = True

    @property
    def width(self) -> int:
        return self.rank

    def solve(self, side: str, moments: np.ndarray, gram: np.ndarray) -> Solution:
        products = moments[:, VECTOR:]
        penalties = moments[:, ONE, ONE, None] * self.regularization
        return Solution(
            _solve_ridge(products[..., VECTOR:] + gram, products[..., VALUE], penalties)
        )


def _solve_ridge(lhs: np.ndarray, rhs: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solve a batch of linear systems after adding the penalties to their diagonals."""
    lhs = lhs.copy()
    diagonal = np.arange(rhs.shape[1])
    lhs[:, diagonal, diagonal] += np.maximum(penalties, _MIN_PENALTY)
    return np.linalg.solve(lhs, rhs[..., None])[..., 0]


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively, using the SplitMix64 constants."""
    values = values * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
