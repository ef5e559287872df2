"""Dot products between sparse unit vectors, accumulated only for pairs that share a term.

Rare terms are scored first, and their partial scores give each query a threshold. The few common
terms, whose postings would dominate the cost, are scanned only where the suffix norms of both
vectors can still reach it (Bayardo, Ma and Srikant, 2007; Anastasiu and Karypis, 2014).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cartreel.kernels import layout
from cartreel.kernels.layout import runs, stable_argsort, split_by_cost

# A term is common if it occurs in more than this fraction of the targets.
_COMMON_SHARE = 1 / 32

# Tolerance that is much larger than any rounding error in a bound and much smaller than any threshold.
SLACK = 1e-6


class SparseEntries(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row, with dictionary-encoded terms."""

    rows: np.ndarray
    codes: np.ndarray
    weights: np.ndarray

    def at(self, index: np.ndarray | slice) -> SparseEntries:
        return SparseEntries(self.rows[index], self.codes[index], self.weights[index])


class Scores(NamedTuple):
    """Scores of query rows against target columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def joined(parts: Sequence[Scores]) -> Scores:
        return Scores(*map(np.concatenate, zip(*parts)))

    def at(self, index: np.ndarray) -> Scores:
        return Scores(self.rows[index], self.columns[index], self.values[index])


# Maps lower bounds on some scores, plus the row count, to each row's minimum required score.
ThresholdFn = Callable[[Scores, int], np.ndarray]


def scores_above_threshold(
    queries: SparseEntries, targets: SparseEntries, threshold_fn: ThresholdFn
) -> Iterator[Scores]:
    """Yield, in batches of rows, every score that reaches its row's threshold within ``SLACK``."""
    if not len(queries.rows) or not len(targets.rows):
        return
    height = queries.rows[-1] + 1
    width = targets.rows[-1] + 1
    doc_freqs = np.bincount(targets.codes, minlength=queries.codes.max() + 1)
    # Common terms are stored densely. Long texts can have more than fit, so cap their number.
    freq_cutoff = np.sort(doc_freqs)[::-1][4 * layout.STRIP_BUDGET // width :].max(
        initial=1
    )
    is_common = doc_freqs > max(width * _COMMON_SHARE, freq_cutoff)
    rare_queries = queries.at(~is_common[queries.codes])
    rare_index = _InvertedIndex(targets.at(~is_common[targets.codes]), doc_freqs)
    common_terms = _CommonTerms(
        queries.at(is_common[queries.codes]),
        targets.at(is_common[targets.codes]),
        doc_freqs,
        height,
        width,
    )

    for start, stop in split_by_cost(
        8 * np.bincount(queries.rows, doc_freqs[queries.codes])
    ):
        batch = rare_queries.at(
            slice(*np.searchsorted(rare_queries.rows, [start, stop]))
        )
        partial = sum_by_cell(rare_index.products(batch, doc_freqs[batch.codes]), width)
        thresholds = threshold_fn(partial, height) - SLACK
        upper_bounds = partial.values + common_terms.bounds(partial)
        rare_candidates = partial.at(
            np.flatnonzero(upper_bounds >= thresholds[partial.rows])
        )
        common_candidates = common_terms.candidates(start, stop, thresholds)
        cells = sum_by_cell(Scores.joined([rare_candidates, common_candidates]), width)
        cells = cells._replace(values=cells.values + common_terms.scores(cells))
        yield cells.at(cells.values >= thresholds[cells.rows])


class _InvertedIndex:
    """Posting lists by term, preserving input order within each list."""

    def __init__(self, entries: SparseEntries, doc_freqs: np.ndarray) -> None:
        self.order = stable_argsort(entries.codes)
        self.postings = entries.at(self.order)
        self.starts = np.searchsorted(self.postings.codes, np.arange(len(doc_freqs)))

    def products(self, queries: SparseEntries, counts: np.ndarray) -> Scores:
        """Multiply each query entry by its term's first ``counts`` postings. Output is unsorted."""
        posting_idx = runs(self.starts[queries.codes], counts)
        values = np.repeat(queries.weights, counts) * self.postings.weights[posting_idx]
        return Scores(
            np.repeat(queries.rows, counts), self.postings.rows[posting_idx], values
        )


class _CommonTerms:
    """Bound and score the contribution of common terms to query-target pairs."""

    def __init__(
        self,
        queries: SparseEntries,
        targets: SparseEntries,
        doc_freqs: np.ndarray,
        height: int,
        width: int,
    ) -> None:
        self._asked = queries
        self._asked_rest = _suffix_norms(queries, doc_freqs)
        self._offsets = np.searchsorted(queries.rows, np.arange(height + 1))
        self._asked_norms = np.sqrt(
            np.bincount(queries.rows, queries.weights**2, height)
        )
        self._held_norms = np.sqrt(np.bincount(targets.rows, targets.weights**2, width))

        # Norms are in [0, 1], so a single key sorts postings by term, then by descending norm.
        norms = _suffix_norms(targets, doc_freqs)
        norm_order = np.argsort(-norms)
        self._index = _InvertedIndex(targets.at(norm_order), doc_freqs)
        self._keys = (
            4.0 * self._index.postings.codes - norms[norm_order][self._index.order]
        )

        terms = np.unique(targets.codes)
        self._slots = np.searchsorted(terms, queries.codes) * width
        self._dense = np.zeros(len(terms) * width)
        self._dense[np.searchsorted(terms, targets.codes) * width + targets.rows] = (
            targets.weights
        )
        self._asked_masks = _term_masks(queries, terms, height)
        self._held_masks = _term_masks(targets, terms, width)

    def bounds(self, cells: Scores) -> np.ndarray:
        """Return an upper bound on each cell's common-term score, or 0 if its masks are disjoint."""
        overlap = (self._asked_masks[cells.rows] & self._held_masks[cells.columns]) != 0
        return self._asked_norms[cells.rows] * self._held_norms[cells.columns] * overlap

    def candidates(self, start: int, stop: int, thresholds: np.ndarray) -> Scores:
        """Return zero-valued cells in a row range that could qualify on common terms alone."""
        span = slice(self._offsets[start], self._offsets[stop])
        queries = self._asked.at(span)
        min_norms = np.minimum(
            thresholds[queries.rows] / np.maximum(self._asked_rest[span], SLACK), 2
        )
        ends = np.searchsorted(self._keys, 4.0 * queries.codes - min_norms, "right")
        cells = self._index.products(queries, ends - self._index.starts[queries.codes])
        return cells._replace(values=np.zeros(len(cells.rows)))

    def scores(self, cells: Scores) -> np.ndarray:
        """Return the contribution of the common terms to each cell."""
        starts = self._offsets[cells.rows]
        counts = self._offsets[cells.rows + 1] - starts
        entries = runs(starts, counts)
        cell_idx = np.repeat(np.arange(len(counts)), counts)
        target_weights = self._dense[self._slots[entries] + cells.columns[cell_idx]]
        return np.bincount(
            cell_idx, self._asked.weights[entries] * target_weights, len(counts)
        )


def sum_by_cell(products: Scores, width: int) -> Scores:
    """Sum the products for each (row, column) cell, sorted by row and column."""
    if not len(products.rows):
        return products
    min_row = products.rows.min()
    column_bits = int(width).bit_length()
    keys = (products.rows - min_row).astype(
        np.int64, copy=False
    ) << column_bits | products.columns
    order = stable_argsort(keys)
    keys = keys[order]
    is_first = np.append(True, keys[1:] != keys[:-1])
    sums = np.bincount(np.cumsum(is_first), products.values[order])[1:]
    keys = keys[is_first]
    return Scores(
        (keys >> column_bits) + min_row, keys & ((1 << column_bits) - 1), sums
    )


def _term_masks(entries: SparseEntries, terms: np.ndarray, height: int) -> np.ndarray:
    """Build a bitmask of the sorted ``terms`` present in each row. Terms may share a bit."""
    masks = np.zeros(height, np.int64)
    np.bitwise_or.at(
        masks, entries.rows, 1 << (np.searchsorted(terms, entries.codes) % 64)
    )
    return masks


def _suffix_norms(entries: SparseEntries, doc_freqs: np.ndarray) -> np.ndarray:
    """Return the norm of each entry's row over that entry's term and all more frequent terms."""
    order = np.lexsort((entries.codes, doc_freqs[entries.codes], entries.rows))
    squares = entries.weights[order] ** 2
    prefix_sums = np.cumsum(squares)
    row_ends = np.cumsum(np.bincount(entries.rows))[entries.rows] - 1
    norms = np.empty_like(squares)
    norms[order] = np.sqrt(prefix_sums[row_ends] - prefix_sums + squares)
    return norms
