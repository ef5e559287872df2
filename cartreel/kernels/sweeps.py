"""Exact scoring of a shard of sparse unit vectors against a sequence of indexed target blocks.

An entry's *suffix norm* is the norm of its vector over its own term and all more frequent terms.
From any term onward, a pair's score grows by at most the product of their suffix norms (Anastasiu
and Karypis, 2014). A query therefore prunes the postings for which that product is a small fraction
of its threshold, which covers most postings of common terms. Only pairs whose partial score is
within that margin of the threshold are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartreel.kernels import layout
from cartreel.kernels.layout import (
    list_lengths,
    stable_lexsort,
    position_in_row,
    runs,
    stable_argsort,
    split_by_cost,
)
from cartreel.kernels.meetings import suffix_norms
from cartreel.kernels.postings import SLACK, SparseEntries, Scores
from cartreel.kernels.selection import first_of_each, kth_lower_bound, gaps_from_max

# Maps aligned arrays of query rows and target rows to a mask of the pairs to keep.
PairFilterFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Maps a matrix of score lower bounds to each row's minimum required score.
ThresholdUpdateFn = Callable[[np.ndarray], np.ndarray]

_ENTRY_COLUMNS = ["terms", "weights", "doc_freqs"]
_TARGET = np.dtype([("id", "<i8"), ("order", "<i8"), ("group", "<i8")])

# Maximum contribution of pruned postings to a score, as a fraction of the threshold.
_UNSEEN_SHARE = 0.2

# Number of quantization levels used to sort a term's postings by suffix norm.
_LEVELS = 256

# Size of the per-query term bitmap, a prefilter that rules out most of a target's terms.
_MARKS = 512

# Each step uses the batch (strip) budget divided by this factor, so its arrays stay in CPU cache.
_STEPS_PER_STRIP = 16

# Scanning one posting uses about as much memory as this many accumulator cells.
_CELLS_PER_POSTING = 4


class SparseVectors(NamedTuple):
    """A CSR matrix with row offsets ``bounds``.

    ``codes`` index into the sorted ``terms`` and are ascending within each row.
    """

    terms: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    weights: np.ndarray


class QueryShard(NamedTuple):
    """Query vectors with their other columns (``labels``) and per-entry suffix norms (``rests``)."""

    labels: pa.Table
    vectors: SparseVectors
    rests: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> QueryShard:
        """Build a shard from list columns of integer ``terms``, ``weights`` and ``doc_freqs``."""
        terms = layout.distinct(pc.list_flatten(table["terms"]))
        lengths = list_lengths(table["terms"])
        offsets = np.append(0, np.cumsum(lengths))
        codes, weights, norms = (
            np.empty(offsets[-1], dtype) for dtype in ("i4", "f8", "f4")
        )
        for start, stop in split_by_cost(_STEPS_PER_STRIP * lengths):
            span, batch = slice(offsets[start], offsets[stop]), table[start:stop]
            rows = np.arange(stop - start).repeat(lengths[start:stop])
            hashes, values, doc_freqs = (
                pc.list_flatten(batch[name]).to_numpy() for name in _ENTRY_COLUMNS
            )
            batch_terms, batch_codes = np.unique(hashes, return_inverse=True)
            batch_codes = np.searchsorted(terms, batch_terms)[batch_codes]
            order = stable_argsort(rows * len(terms) + batch_codes)
            codes[span], weights[span] = batch_codes[order], values[order]
            rarest_first = span.start + stable_lexsort(rows, doc_freqs[order])
            norms[rarest_first] = suffix_norms(rows, weights[rarest_first])
        vectors = SparseVectors(terms, offsets, codes, weights)
        return QueryShard(table.drop_columns(_ENTRY_COLUMNS), vectors, norms)


class TargetBlock(NamedTuple):
    """Targets and their inverted index. ``keys`` sort postings by term, then descending suffix norm."""

    labels: pa.Table
    vectors: SparseVectors
    starts: np.ndarray
    keys: np.ndarray
    holders: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> TargetBlock:
        labels, vectors, norms = QueryShard.of(table)
        starts = np.append(0, np.cumsum(np.bincount(vectors.codes))).astype(np.int32)
        keys = np.empty(len(norms), np.min_scalar_type(-_LEVELS * len(starts)))
        lengths = np.diff(vectors.bounds)
        for start, stop in split_by_cost(_STEPS_PER_STRIP * lengths):
            span = slice(vectors.bounds[start], vectors.bounds[stop])
            keys[span] = _keys(vectors.codes[span], np.minimum(norms[span], 1))
        del norms
        order = stable_argsort(keys)
        keys.sort()
        rows = np.arange(len(labels), dtype=np.min_scalar_type(len(labels)))
        posting_rows = rows.repeat(lengths)[order]
        weights = vectors.weights.astype(np.float32)[order]
        return TargetBlock(labels, vectors, starts, keys, posting_rows, weights)


def to_bytes(side: QueryShard | TargetBlock) -> pa.Buffer:
    labels, vectors, *arrays = side
    parts = [labels.to_struct_array().combine_chunks(), *vectors, *arrays]
    columns = {
        str(i): pa.ListArray.from_arrays([0, len(part)], part)
        for i, part in enumerate(parts)
    }
    batch = pa.record_batch(columns)

    def write(sink: pa.NativeFile) -> pa.NativeFile:
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write(batch)
        return sink

    # Preallocate the exact size, since a growable buffer could reserve up to twice as much.
    data = pa.allocate_buffer(write(pa.MockOutputStream()).size())
    write(pa.FixedSizeBufferWriter(data))
    return data


def from_bytes[Side: (QueryShard, TargetBlock)](
    side_type: type[Side], data: pa.Buffer
) -> Side:
    """Deserialize the output of ``to_bytes``. The arrays are zero-copy views of the buffer."""
    labels, *parts = (
        column.values for column in pa.ipc.open_stream(data).read_next_batch().columns
    )
    arrays = [part.to_numpy() for part in parts]
    n_fields = len(SparseVectors._fields)
    return side_type(
        pa.Table.from_struct_array(labels),
        SparseVectors(*arrays[:n_fields]),
        *arrays[n_fields:],
    )


class ShardBlockPair:
    """Score a shard against a block. Query terms not in the block add nothing and are dropped."""

    def __init__(self, shard: QueryShard, block: TargetBlock) -> None:
        query_vectors = shard.vectors
        terms = block.vectors.terms
        positions = np.searchsorted(terms, query_vectors.terms).clip(max=len(terms) - 1)
        self._codes = np.where(terms[positions] == query_vectors.terms, positions, -1)
        self._shard, self._block = shard, block

    def scores(
        self,
        thresholds: np.ndarray,
        pair_filter: PairFilterFn | None,
        threshold_fn: ThresholdUpdateFn,
    ) -> Iterator[Scores]:
        """Yield positive scores that reach their threshold within ``SLACK``, in whole-row batches."""
        query_vectors = self._shard.vectors
        thresholds = thresholds.copy()
        lengths = np.diff(query_vectors.bounds)
        for start, stop in split_by_cost(_STEPS_PER_STRIP * lengths // 2 + _MARKS // 2):
            span = slice(query_vectors.bounds[start], query_vectors.bounds[stop])
            rows = np.arange(stop - start).repeat(lengths[start:stop])
            queries = SparseEntries(
                rows,
                self._codes[query_vectors.codes[span]],
                query_vectors.weights[span],
            )
            in_vocab = np.flatnonzero(queries.codes >= 0)
            queries = queries.at(in_vocab)
            norms = self._shard.rests[span][in_vocab]
            for cells in _coalesce_batches(
                self._candidates(queries, norms, thresholds[start:stop], threshold_fn)
            ):
                rows, columns = np.divmod(cells, len(self._block.labels))
                if pair_filter:
                    keep = pair_filter(start + rows, columns)
                    rows, columns = rows[keep], columns[keep]
                exact = Scores(
                    start + rows, columns, self._in_full(queries, rows, columns)
                )
                yield exact.at(exact.values >= thresholds[exact.rows] - SLACK)

    def _candidates(
        self,
        queries: SparseEntries,
        norms: np.ndarray,
        thresholds: np.ndarray,
        threshold_fn: ThresholdUpdateFn,
    ) -> Iterator[np.ndarray]:
        """Yield the row-major indices of cells that may reach their thresholds.

        If a batch has any zero threshold, its thresholds are raised in place using ``threshold_fn``.
        """
        if not len(queries.rows):
            return
        block = self._block
        height = queries.rows[-1] + 1
        width = len(self._block.labels)
        margins = _UNSEEN_SHARE * thresholds
        starts = block.starts[queries.codes]
        ends = block.starts[queries.codes + 1]
        max_keys = _keys(queries.codes, margins[queries.rows] / norms).astype(
            block.keys.dtype
        )
        truncated = np.flatnonzero(block.keys[ends - 1] > max_keys)
        ends[truncated] = np.searchsorted(block.keys, max_keys[truncated], "right")
        n_postings = (ends - starts).astype(np.int64)
        weights = queries.weights.astype(np.float32)
        cell_offsets = queries.rows * width
        row_offsets = np.searchsorted(queries.rows, np.arange(height + 1))

        # All products are non-negative, so this factor bounds the float32 rounding error.
        safety_factors = 1 - (np.diff(row_offsets) + 4) * float(
            np.finfo(np.float32).eps
        )
        costs = width // _CELLS_PER_POSTING + np.bincount(queries.rows, n_postings)
        for start, stop in split_by_cost(_STEPS_PER_STRIP * costs):
            batch = slice(start, stop)
            span = slice(row_offsets[start], row_offsets[stop])
            sums = np.zeros((stop - start, width), np.float32)
            posting_idx = runs(starts[span], n_postings[span])
            counts = n_postings[span]
            cells = (cell_offsets[span] - start * width).repeat(counts)
            cells += block.holders.take(posting_idx)
            np.add.at(
                sums.ravel(),
                cells,
                weights[span].repeat(counts) * block.weights[posting_idx],
            )
            if not thresholds[batch].all():
                thresholds[batch] = np.maximum(
                    thresholds[batch],
                    threshold_fn(sums).clip(0) * safety_factors[batch],
                )
            cutoffs = np.maximum(
                (thresholds[batch] - margins[batch]) * safety_factors[batch] - SLACK, 0
            )
            yield start * width + _sparse_flatnonzero(
                sums > cutoffs.astype(np.float32)[:, None]
            )

    def _in_full(
        self, queries: SparseEntries, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        targets = self._block.vectors
        values = np.zeros(len(rows))
        keys = queries.rows * len(targets.terms) + queries.codes
        starts = targets.bounds[columns]
        lengths = targets.bounds[1:][columns] - starts
        bitmap = np.zeros((queries.rows[-1] + 1) * _MARKS, bool)
        bitmap[queries.rows * _MARKS + (queries.codes & _MARKS - 1)] = True
        for start, stop in split_by_cost(_STEPS_PER_STRIP * lengths):
            query_rows = rows[start:stop]
            counts = lengths[start:stop]
            entries = runs(starts[start:stop], counts)
            codes = targets.codes[entries]
            hits = np.flatnonzero(
                bitmap[(query_rows * _MARKS).repeat(counts) + (codes & _MARKS - 1)]
            )
            cells = np.arange(len(query_rows)).repeat(counts)[hits]
            probe_keys = query_rows[cells] * len(targets.terms) + codes[hits]
            positions = np.searchsorted(keys, probe_keys).clip(max=len(keys) - 1)
            products = (
                queries.weights[positions]
                * targets.weights[entries[hits]]
                * (keys[positions] == probe_keys)
            )
            values[start:stop] = np.bincount(cells, products, len(query_rows))
        return values


class TopKAccumulator:
    """Track each query's running top ``k`` positive scores, with at most one per target group.

    Scores are compared to ``decimals`` places. Ties are broken by lowest ``order``, then ``id``.
    """

    def __init__(self, height: int, k: int, decimals: int) -> None:
        self._values = np.zeros((height, k))
        self._targets = np.zeros((height, k), _TARGET)
        self._k, self._decimals = k, decimals

    @staticmethod
    def targets(*columns: pa.ChunkedArray) -> np.ndarray:
        """Build a structured array of targets from ``id``, ``order`` and ``group`` columns."""
        return np.rec.fromarrays(
            [column.to_numpy() for column in columns], _TARGET
        ).view(np.ndarray)

    def search(
        self,
        scorer: ShardBlockPair,
        targets: np.ndarray,
        excluded_groups: np.ndarray | None,
    ) -> None:
        """Merge in the top matches from a block of ``targets``, skipping each query's excluded group."""
        groups = targets["group"]
        first_per_group = np.sort(np.unique(groups, return_index=True)[1])

        def is_allowed(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            return excluded_groups[rows] != groups[columns]

        def estimate_thresholds(sums: np.ndarray) -> np.ndarray:
            deduplicated = (
                sums
                if len(first_per_group) == len(groups)
                else sums.take(first_per_group, axis=1)
            )
            return kth_lower_bound(
                deduplicated, self._k + (excluded_groups is not None)
            )

        thresholds = self._values[:, -1]
        for scores in scorer.scores(
            thresholds,
            None if excluded_groups is None else is_allowed,
            estimate_thresholds,
        ):
            self._offer(scores.at(np.round(scores.values, self._decimals) > 0), targets)

    def entries(self, row_slice: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the relative row, target and score of each result in ``row_slice``, in rank order."""
        filled = self._values[row_slice] > 0
        return (
            np.nonzero(filled)[0],
            self._targets[row_slice][filled],
            self._values[row_slice][filled],
        )

    def _offer(self, scores: Scores, targets: np.ndarray) -> None:
        affected_rows, inverse = np.unique(scores.rows, return_inverse=True)
        rows = np.append(np.arange(len(affected_rows)).repeat(self._k), inverse)
        values = np.append(self._values[affected_rows], scores.values)
        candidates = np.append(
            self._targets.take(affected_rows, axis=0), targets.take(scores.columns)
        )
        order = np.flatnonzero(values)
        sort_keys = (
            rows,
            gaps_from_max(values, self._decimals),
            candidates["order"],
            candidates["id"],
        )
        order = order[stable_lexsort(*(key[order] for key in sort_keys))]
        order = order[first_of_each(rows[order], candidates["group"][order])]
        ranks = position_in_row(rows[order])
        top_idx = order[ranks < self._k]
        ranks = ranks[ranks < self._k]
        cells = affected_rows[rows[top_idx]] * self._k + ranks
        self._values.put(cells, values[top_idx])
        self._targets.put(cells, candidates.take(top_idx))


def _keys(codes: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Build a sort key that orders by term, then by descending suffix norm.

    A norm above 1 sorts before all postings of its term.
    """
    levels = np.floor((1 - norms) * _LEVELS).clip(-1, _LEVELS - 1).astype(np.int16)
    return codes.astype(np.int64) * _LEVELS + levels


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``flatnonzero`` for a mostly false mask, bit-packing it to skip eight values at once."""
    packed = np.packbits(mask)
    byte_idx = np.flatnonzero(packed != 0)
    bit_idx = np.flatnonzero(np.unpackbits(packed[byte_idx]))
    return byte_idx[bit_idx >> 3] << 3 | bit_idx & 7


def _coalesce_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small batches until they are large enough to fill a processing step."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += len(batch)
        if _STEPS_PER_STRIP * size > layout.STRIP_BUDGET:
            yield np.concatenate(pending)
            pending, size = [], 0
    if size:
        yield np.concatenate(pending)
