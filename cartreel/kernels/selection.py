"""Per-row top-k selection over a block of scores."""

from __future__ import annotations

import numpy as np

from cartreel.kernels.layout import stable_lexsort, position_in_row

_LANES_PER_RESULT = 8


def top_k_cells(
    scores: np.ndarray, k: int, threshold: np.ndarray | float, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column of each row's top ``k`` rounded scores that reach the threshold.

    Ties are broken by the lowest column index.
    """
    cutoff = np.maximum(threshold, np.round(kth_lower_bound(scores, k), decimals))
    rows, columns = _cells_above_threshold(scores, cutoff, decimals)
    rounded = np.round(scores[rows, columns], decimals)

    # Any number of cells may tie at the cutoff, but only the first k per row need sorting.
    keep = rounded > cutoff[rows]
    tied = np.flatnonzero(~keep)
    keep[tied[position_in_row(rows[tied]) < k]] = True
    rows = rows[keep]
    columns = columns[keep]
    rounded = rounded[keep]

    top_idx = np.lexsort((-rounded, rows))[position_in_row(rows) < k]
    return rows[top_idx], columns[top_idx]


def top_k_per_row(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores.

    Scores must be in [0, 1] and sorted by row. They are compared to six decimals, and ties keep
    their input order.
    """
    return np.argsort(2 * rows - np.round(scores, 6), kind="stable")[
        position_in_row(rows) < k
    ]


def kth_highest_score(
    rows: np.ndarray, scores: np.ndarray, k: int, height: int
) -> np.ndarray:
    """Return each row's ``k``-th highest score, or 0 if it has fewer than ``k``.

    Scores must be in [0, 1] and sorted by row.
    """
    offsets = np.searchsorted(rows, np.arange(height + 1))
    full_rows = np.flatnonzero(np.diff(offsets) >= k)
    kth_scores = np.zeros(height)
    kth_scores[full_rows] = (
        2.0 * full_rows - np.sort(2.0 * rows - scores)[offsets[full_rows] + k - 1]
    )
    return kth_scores


def gaps_from_max(scores: np.ndarray, decimals: int) -> np.ndarray:
    """Return each rounded score's distance below the maximum, in units of the last decimal."""
    quantized = np.rint(scores * 10.0**decimals).astype(np.int64)
    return quantized.max(initial=0) - quantized


def first_of_each(rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Deduplicate by (row, group), returning the indices of first occurrences in input order."""
    order = stable_lexsort(rows, groups)
    rows, groups = rows[order], groups[order]
    is_duplicate = (rows[1:] == rows[:-1]) & (groups[1:] == groups[:-1])
    return np.sort(np.delete(order, 1 + np.flatnonzero(is_duplicate)))


def top_k_candidate_mask(
    rows: np.ndarray, scores: np.ndarray, k: int, decimals: int
) -> np.ndarray:
    """Flag the scores that could be in their row's top ``k`` under any tie-breaking rule.

    Scores must be positive and sorted by row.
    """
    top_idx = top_k_per_row(rows, scores / scores.max(initial=1), k)
    cutoff = np.full(rows.max(initial=0) + 1, np.inf)
    np.minimum.at(cutoff, rows[top_idx], scores[top_idx])
    return scores >= cutoff[rows] - 2 * 10.0**-decimals


def _cells_above_threshold(
    scores: np.ndarray, threshold: np.ndarray | float, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column of every score that reaches its row's threshold after rounding."""
    threshold = np.broadcast_to(threshold, len(scores))
    is_candidate = scores >= (threshold - 0.6 * 10.0**-decimals)[:, None]
    rows, columns = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
    keep = np.round(scores[rows, columns], decimals) >= threshold[rows]
    return rows[keep], columns[keep]


def kth_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's ``k``-th highest score, much faster than a partial sort.

    Columns are assigned round-robin to lanes. The lane maxima come from distinct cells, so their
    ``k``-th highest is a valid lower bound.
    """
    height, width = scores.shape
    if width < k:
        return np.full(height, -np.inf)
    n_lanes = min(width, _LANES_PER_RESULT * k)
    maxima = (
        scores[:, : width - width % n_lanes].reshape(height, -1, n_lanes).max(axis=1)
    )
    return np.sort(maxima, axis=1)[:, -k]
