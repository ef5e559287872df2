"""Hypergeometric upper-tail probabilities, computed in log space to avoid underflow."""

from __future__ import annotations

import math

import numpy as np

# Lookup table of log(n!) - n log n + n for small n, where Stirling's series is too inaccurate.
_STIRLING_REMAINDERS = np.array(
    [math.lgamma(n + 1) - n * math.log(n or 1) + n for n in range(64)]
)


def log_hypergeom_tail(
    overlap: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Return the natural log of the probability that two random subsets share >= ``overlap`` items.

    The subsets contain ``n_left`` and ``n_right`` of ``total`` items. Terms are summed away from
    the mean, where they decay quickly, so overlaps at or below the mean use the complement.
    """
    overlap, n_left, n_right, total = (
        counts.astype(float) for counts in (overlap, n_left, n_right, total)
    )
    result = np.zeros(len(overlap))
    above_mean = overlap * total > n_left * n_right
    result[above_mean] = _log_tail_sum(
        overlap[above_mean], n_left[above_mean], n_right[above_mean], total[above_mean]
    )
    below_mean = ~above_mean & (overlap > np.maximum(n_left + n_right - total, 0))
    complement_args = (
        counts[below_mean]
        for counts in (n_left - overlap + 1, n_left, total - n_right, total)
    )
    result[below_mean] = np.log1p(-np.exp(_log_tail_sum(*complement_args)))
    return result


def _log_tail_sum(
    overlap: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, total: np.ndarray
) -> np.ndarray:
    sums = np.ones(len(overlap))
    active_rows = np.arange(len(overlap))
    k, term = overlap, np.ones(len(overlap))
    while len(active_rows):
        a = n_left[active_rows]
        b = n_right[active_rows]
        n = total[active_rows]
        term = term * (a - k) * (b - k) / ((k + 1) * (n - a - b + k + 1))
        sums[active_rows] += term
        unconverged = term > sums[active_rows] * 1e-18
        active_rows = active_rows[unconverged]
        k = k[unconverged] + 1
        term = term[unconverged]
    return _log_hypergeom_pmf(overlap, n_left, n_right, total) + np.log(sums)


def _log_hypergeom_pmf(
    overlap: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Compute the log PMF from the deviance of each contingency table cell (Loader, 2000).

    Subtracting large log-factorials directly would cause catastrophic cancellation.
    """
    row_totals = (n_left, total - n_left)
    col_totals = (n_right, total - n_right)
    observed = (
        overlap,
        n_left - overlap,
        n_right - overlap,
        total - n_left - n_right + overlap,
    )
    expected = [row * col / total for row in row_totals for col in col_totals]
    deviation = overlap - expected[0]
    log_prob = sum(
        map(_stirling_remainder, (*row_totals, *col_totals))
    ) - _stirling_remainder(total)
    for cell, mean, sign in zip(observed, expected, (1, -1, -1, 1)):
        log_ratio = np.log1p(
            sign * deviation / mean, out=np.zeros(len(cell)), where=cell > 0
        )
        log_prob -= cell * log_ratio - sign * deviation + _stirling_remainder(cell)
    return log_prob


def _stirling_remainder(counts: np.ndarray) -> np.ndarray:
    """Return ``log(n!) - n log n + n`` for each count."""
    n = np.maximum(counts, len(_STIRLING_REMAINDERS))
    series = (
        np.log(2 * np.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    )
    return np.where(
        counts < n,
        _STIRLING_REMAINDERS.take(counts.astype(np.int64), mode="clip"),
        series,
    )
