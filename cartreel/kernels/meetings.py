"""Score sparse unit vectors that are known to share a term, from that term onward.

A *posting group* (``meetings`` in ``Postings``) holds query and target postings of one term. A pair
reaches the query's threshold either on that term alone, which is found by sorting on weight, or
with a later shared term, which is found by joining on those terms. No other pair is evaluated.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cartreel.kernels.layout import runs, stable_argsort, split_by_cost
from cartreel.kernels.postings import SLACK, SparseEntries, Scores, sum_by_cell

# Ensures the norms remain upper bounds despite rounding error from subtracting long cumulative sums.
_SQUARED_NORM_TOLERANCE = 1e-9

# Each step uses the batch (strip) budget divided by this factor, so its arrays stay in CPU cache.
_STEPS_PER_STRIP = 8

# Smaller posting groups are not worth checking for a cluster of near-duplicates.
_HOT_GROUP_SIZE = 8


class Postings(NamedTuple):
    """Entry indices and their zero-based posting group ids (``meetings``)."""

    meetings: np.ndarray
    entries: np.ndarray

    def at(self, index: np.ndarray | slice) -> Postings:
        return Postings(self.meetings[index], self.entries[index])

    def plus(self, other: Postings) -> Postings:
        return Postings(*map(np.concatenate, zip(self, other)))

    def within(self, start: int, stop: int) -> Postings:
        """Select groups in ``[start, stop)`` and renumber from 0. Input must be sorted by group."""
        selected = self.at(slice(*np.searchsorted(self.meetings, [start, stop])))
        return selected._replace(meetings=selected.meetings - start)


def suffix_norms(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the norm of each entry's row from that entry onward. Input must be sorted by row."""
    prefix_sums = np.append(0, np.cumsum(weights**2))
    return np.sqrt(
        prefix_sums[np.cumsum(np.bincount(rows))[rows]]
        - prefix_sums[:-1]
        + _SQUARED_NORM_TOLERANCE
    )


def score_posting_groups(
    vectors: SparseEntries, thresholds: np.ndarray, queries: Postings, targets: Postings
) -> Iterator[Scores]:
    """Yield unordered batches of row-pair scores that reach the query row's threshold.

    All rows must list their terms in the same order. A pair gets its full score in the group of its
    first shared term. Later groups may emit the pair again with a partial score.
    """
    joiner = _PostingJoiner(vectors, np.maximum(thresholds - SLACK, 0))
    queries, targets = _prune_redundant_pairs(queries, targets, joiner.previous)
    queries = queries.at(stable_argsort(queries.meetings))
    targets = targets.at(
        np.argsort(_falling(targets.meetings, joiner.rests[targets.entries]))
    )
    combined = queries.plus(targets)
    costs = np.bincount(combined.meetings, joiner.later[combined.entries] + 1)
    for start, stop in split_by_cost(_STEPS_PER_STRIP * costs):
        yield from joiner.scores(
            queries.within(start, stop), targets.within(start, stop)
        )


def _prune_redundant_pairs(
    queries: Postings, targets: Postings, prev_terms: np.ndarray
) -> tuple[Postings, Postings]:
    """Avoid comparing near-duplicates again at every term after the first one they share.

    If most target postings in a group have the same previous term, they move to a separate group
    that includes only the queries with a different previous term.
    """
    n_groups = max(side.meetings.max(initial=0) for side in (queries, targets)) + 1
    base = len(prev_terms) + 1
    sizes = np.bincount(targets.meetings, minlength=n_groups)
    hot = targets.at(
        (sizes[targets.meetings] >= _HOT_GROUP_SIZE)
        & (prev_terms[targets.entries] >= 0)
    )
    keys, counts = np.unique(
        hot.meetings * base + prev_terms[hot.entries], return_counts=True
    )
    group_ids, terms = np.divmod(keys[2 * counts > sizes[keys // base]], base)
    majority_terms = np.full(n_groups, -2)
    majority_terms[group_ids] = terms
    in_majority = prev_terms[targets.entries] == majority_terms[targets.meetings]
    group_terms = majority_terms[queries.meetings]
    unmatched = queries.at(
        (group_terms >= 0) & (prev_terms[queries.entries] != group_terms)
    )
    replicated = unmatched._replace(meetings=unmatched.meetings + n_groups)
    return queries.plus(replicated), targets._replace(
        meetings=targets.meetings + n_groups * in_majority
    )


class _PostingJoiner:
    """Join and score the query and target postings of each group.

    For each entry, ``rests`` holds its suffix norm, ``later`` the number of entries after it in its
    row, and ``previous`` the preceding term (-1 at the start of a row).
    """

    def __init__(self, vectors: SparseEntries, thresholds: np.ndarray) -> None:
        self._vectors = vectors
        self._floors = thresholds
        rows = vectors.rows
        self._n_codes = int(vectors.codes.max()) + 1
        self.rests = suffix_norms(rows, vectors.weights)
        self.later = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows)) - 1
        is_row_start = np.roll(self.later, 1) == 0
        self.previous = np.where(is_row_start, -1, np.roll(vectors.codes, 1))

    def scores(self, queries: Postings, targets: Postings) -> Iterator[Scores]:
        rows, _, weights = self._vectors
        n_targets = len(targets.entries)
        thresholds = self._floors[rows[queries.entries]]
        query_weights = weights[queries.entries]
        target_weights = weights[targets.entries]
        group_starts = np.searchsorted(targets.meetings, queries.meetings)

        # A query can only reach its threshold with the target postings before its cutoff.
        norm_keys = _falling(targets.meetings, self.rests[targets.entries])
        cutoffs = _find_score_cutoffs(
            norm_keys, queries.meetings, thresholds, self.rests[queries.entries]
        )
        weight_keys = _falling(targets.meetings, target_weights)
        weight_order = np.argsort(weight_keys)
        n_single = (
            _find_score_cutoffs(
                weight_keys[weight_order], queries.meetings, thresholds, query_weights
            )
            - group_starts
        )

        target_idx, target_keys, target_suffix_weights = self._later_terms(targets)
        order = stable_argsort(target_keys)
        target_idx = target_idx[order]
        target_suffix_weights = target_suffix_weights[order]
        index = target_keys[order] * n_targets + target_idx
        query_idx, query_keys, query_suffix_weights = self._later_terms(queries)
        match_starts = np.searchsorted(index, query_keys * n_targets)
        n_matches = (
            np.searchsorted(index, query_keys * n_targets + cutoffs[query_idx])
            - match_starts
        )

        costs = n_single + np.bincount(query_idx, n_matches, len(n_single))
        for start, stop in split_by_cost(_STEPS_PER_STRIP * costs):
            batch = slice(start, stop)
            span = slice(*np.searchsorted(query_idx, [start, stop]))
            matches = runs(match_starts[span], n_matches[span])
            counts = n_matches[span]
            products = (
                np.repeat(query_suffix_weights[span], counts)
                * target_suffix_weights[matches]
            )
            multi_term = Scores(
                np.repeat(query_idx[span], counts), target_idx[matches], products
            )
            single_idx = weight_order[runs(group_starts[batch], n_single[batch])]
            single_term = Scores(
                np.repeat(np.arange(start, stop), n_single[batch]),
                single_idx,
                np.zeros(len(single_idx)),
            )
            q, t, values = sum_by_cell(
                Scores.joined([multi_term, single_term]), n_targets
            )
            values += query_weights[q] * target_weights[t]
            hits = np.flatnonzero(values >= thresholds[q])
            yield self._between_rows(
                queries.entries[q[hits]], targets.entries[t[hits]], values[hits]
            )

    def _later_terms(
        self, postings: Postings
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Explode each posting's row suffix into posting index, (group, term) join key and weight."""
        counts = self.later[postings.entries]
        posting_idx = np.arange(len(counts)).repeat(counts)
        suffix_idx = runs(postings.entries + 1, counts)
        keys = (
            postings.meetings[posting_idx] * self._n_codes
            + self._vectors.codes[suffix_idx]
        )
        return posting_idx, keys, self._vectors.weights[suffix_idx]

    def _between_rows(
        self, query_entries: np.ndarray, target_entries: np.ndarray, values: np.ndarray
    ) -> Scores:
        """Map entry pairs to row pairs, dropping those already scored at a shared previous term."""
        prev_terms = self.previous[query_entries]
        rows = self._vectors.rows
        is_new = (prev_terms < 0) | (prev_terms != self.previous[target_entries])
        return Scores(rows[query_entries], rows[target_entries], values).at(is_new)


def _falling(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build a sort key that orders by group, then by descending value. Values must be in [0, 2]."""
    return 4.0 * group_ids - values


def _find_score_cutoffs(
    keys: np.ndarray, group_ids: np.ndarray, thresholds: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Find where ``value * factor`` drops below the threshold in sorted ``_falling`` keys."""
    min_values = np.minimum(thresholds / np.maximum(factors, SLACK), 2)
    return np.searchsorted(keys, _falling(group_ids, min_values), "right")
