"""Co-occurrence counting and frequent itemset mining within a single tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cartreel.kernels.layout import (
    flatten_lists,
    list_lengths,
    position_in_row,
    runs,
    split_by_cost,
)


def count_cooccurrences(
    table: pa.Table, min_count: int = 1
) -> Iterator[pa.RecordBatch]:
    """Count the rows containing each pair of values from the ``left`` and ``right`` lists.

    Only counts of at least ``min_count`` are returned. The ``min_count - 1`` largest rows cannot
    reach that threshold alone, so they are never expanded into pairs: they only increment the
    counts of pairs found in other rows.
    """
    left_rows, left = flatten_lists(table["left"])
    right_rows, right = flatten_lists(table["right"])
    left = left.dictionary_encode()
    right = right.dictionary_encode()
    left_codes, right_codes = (
        left.indices.to_numpy().astype(np.int64),
        right.indices.to_numpy(),
    )
    n_left = len(left.dictionary)
    n_right = len(right.dictionary)
    right_lengths = list_lengths(table["right"])
    right_offsets = np.cumsum(right_lengths) - right_lengths

    largest_rows = np.argsort(-list_lengths(table["left"]) * right_lengths)[
        : min_count - 1
    ]
    deferred_counts = [
        (
            np.bincount(left_codes[left_rows == row], minlength=n_left),
            np.bincount(right_codes[right_rows == row], minlength=n_right),
        )
        for row in largest_rows
    ]
    regular_idx = np.flatnonzero(~np.isin(left_rows, largest_rows))
    regular_idx = regular_idx[np.argsort(left_codes[regular_idx])]
    left_rows, left_codes = left_rows[regular_idx], left_codes[regular_idx]

    for start, stop in split_by_cost(
        np.bincount(left_codes, right_lengths[left_rows], n_left)
    ):
        span = slice(*np.searchsorted(left_codes, [start, stop]))
        fanout = right_lengths[left_rows[span]]
        paired_codes = right_codes[runs(right_offsets[left_rows[span]], fanout)]
        pair_keys = np.repeat(left_codes[span] * n_right, fanout) + paired_codes
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        pair_left, pair_right = np.divmod(pair_keys, max(n_right, 1))
        for has_left, has_right in deferred_counts:
            counts += has_left[pair_left] * has_right[pair_right]
        keep = counts >= min_count
        yield pa.record_batch(
            [
                left.dictionary.take(pair_left[keep]),
                right.dictionary.take(pair_right[keep]),
                counts[keep],
            ],
            names=["left", "right", "together"],
        )


def mine_frequent_itemsets(
    transactions: pa.ChunkedArray, weights: np.ndarray, min_count: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield itemsets with a weighted support count of at least ``min_count``, and their counts.

    Each transaction must be sorted. Itemsets are extended one item at a time, using only items
    that were frequent at the previous level.
    """
    rows, items = flatten_lists(transactions)
    items = items.dictionary_encode()
    n_items = len(items.dictionary)

    def extend_prefixes(
        prefixes: np.ndarray,
        prefix_idx: np.ndarray,
        row: np.ndarray,
        code: np.ndarray,
        weight,
    ):
        """Extend recursively. Each entry is an item ``code`` after ``prefixes[prefix_idx]`` in ``row``."""
        candidates, candidate_idx = np.unique(
            prefix_idx * n_items + code, return_inverse=True
        )
        counts = np.bincount(candidate_idx, weight).astype(np.int64)
        frequent = counts >= min_count
        if not frequent.any():
            return
        extended = np.column_stack(
            [prefixes[candidates[frequent] // n_items], candidates[frequent] % n_items]
        )
        yield extended, counts[frequent]

        keep = frequent[candidate_idx]
        prefix_idx = (np.cumsum(frequent) - 1)[candidate_idx[keep]]
        row = row[keep]
        code = code[keep]
        weight = weight[keep]
        suffix_lengths = np.bincount(row)[row] - position_in_row(row) - 1
        for start, stop in split_by_cost(np.bincount(prefix_idx, suffix_lengths)):
            heads = np.flatnonzero((prefix_idx >= start) & (prefix_idx < stop))
            head = np.repeat(heads, suffix_lengths[heads])
            tail = runs(heads + 1, suffix_lengths[heads])
            yield from extend_prefixes(
                extended, prefix_idx[head], head, code[tail], weight[tail]
            )

    empty_prefix = np.zeros((1, 0), dtype=np.int64)
    for itemsets, counts in extend_prefixes(
        empty_prefix, rows * 0, rows, items.indices.to_numpy(), weights[rows]
    ):
        offsets = np.arange(0, itemsets.size + 1, itemsets.shape[1], dtype=np.int32)
        yield pa.ListArray.from_arrays(
            offsets, items.dictionary.take(itemsets.ravel())
        ), counts
