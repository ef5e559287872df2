"""Batched dot products between the query rows and the target rows of one tile.

Sparse vectors use the ``terms`` and ``weights`` list columns, and dense vectors use ``vector``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartreel.kernels.layout import (
    as_matrix,
    flatten_lists,
    list_lengths,
    split_by_cost,
)
from cartreel.kernels.postings import SparseEntries

ScoreBatches = Iterator[tuple[int, np.ndarray]]


def encode_entries(
    queries: pa.Table, targets: pa.Table
) -> tuple[SparseEntries, SparseEntries]:
    """Dictionary-encode both sides in row order, using the targets' vocabulary.

    Out-of-vocabulary query terms cannot contribute to a score and are dropped.
    """
    (query_rows, query_terms), (target_rows, target_terms) = (
        flatten_lists(side["terms"]) for side in (queries, targets)
    )
    vocabulary = target_terms.dictionary_encode()
    query_codes = (
        pc.index_in(query_terms, vocabulary.dictionary).fill_null(-1).to_numpy()
    )
    query_entries = SparseEntries(
        query_rows, query_codes, pc.list_flatten(queries["weights"]).to_numpy()
    )
    target_weights = pc.list_flatten(targets["weights"]).to_numpy()
    target_entries = SparseEntries(
        target_rows, vocabulary.indices.to_numpy(), target_weights
    )
    return query_entries.at(query_codes >= 0), target_entries


def paired_scores(
    queries: pa.Table, rows: np.ndarray, targets: pa.Table, columns: np.ndarray
) -> np.ndarray:
    """Return the dot product of query ``rows[i]`` and target ``columns[i]`` for each ``i``."""
    lengths = (
        list_lengths(queries["terms"])[rows] + list_lengths(targets["terms"])[columns]
    )
    scores = np.zeros(len(rows))
    for start, stop in split_by_cost(lengths):
        pairs = queries.take(rows[start:stop]), targets.take(columns[start:stop])
        left, right = encode_entries(*pairs)
        join_keys = (
            side.rows * len(right.codes) + side.codes for side in (left, right)
        )
        _, left_idx, right_idx = np.intersect1d(
            *join_keys, assume_unique=True, return_indices=True
        )
        products = left.weights[left_idx] * right.weights[right_idx]
        scores[start:stop] = np.bincount(left.rows[left_idx], products, stop - start)
    return scores


def dense_scores(queries: pa.Table, targets: pa.Table) -> ScoreBatches:
    """Yield ``(first query row, scores against all targets)`` for vectors of equal length.

    A target whose ``target_id`` is in a query's ``excluded`` list scores negative infinity.
    """
    left = as_matrix(queries["vector"])
    right = np.ascontiguousarray(as_matrix(targets["vector"]).T)
    excluded_rows, excluded_ids = flatten_lists(queries["excluded"])
    positions = (
        pc.index_in(excluded_ids, targets["target_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    excluded_rows = excluded_rows[positions >= 0]
    excluded_columns = positions[positions >= 0]
    for start, stop in split_by_cost(np.full(len(queries), len(targets))):
        scores = left[start:stop] @ right
        span = slice(*np.searchsorted(excluded_rows, [start, stop]))
        scores[excluded_rows[span] - start, excluded_columns[span]] = -np.inf
        yield start, scores
