"""Index arithmetic on Arrow list columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of scores or products a kernel holds at once. Bounds memory use beyond the tile.
STRIP_BUDGET = 1_000_000


def list_lengths(column: pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def flatten_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into ``(row_indices, elements)``."""
    rows = np.repeat(np.arange(len(column)), list_lengths(column))
    return rows, pc.list_flatten(column).combine_chunks()


def binary_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of one or more binary values, and their offsets into it."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: pa.Buffer) -> pa.Array:
    """Wrap a buffer as a single-element binary array without copying."""
    offsets = pa.py_buffer(np.array([0, data.size], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, data])


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert non-empty, equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to a list array. Inverse of ``as_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_list_array(rows: np.ndarray, values: pa.Array, n_rows: int) -> pa.ListArray:
    """Build a list array from values sorted by row. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)), values
    )


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(column: pa.ChunkedArray) -> np.ndarray:
    """Return the sorted distinct integers in a column, making only one copy of the data."""
    values = np.concatenate(
        [np.zeros(0, np.int64), *(chunk.to_numpy() for chunk in column.chunks)]
    )
    values.sort()
    return values[run_starts(values)]


def position_in_row(rows: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its row. Entries must be sorted by row."""
    sizes = np.bincount(rows)
    return np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stable ``argsort`` for integers. Sorting keys packed with their indices is much faster."""
    index_bits = len(keys).bit_length()
    if (
        not len(keys)
        or keys.min() < 0
        or int(keys.max()).bit_length() + index_bits > 63
    ):
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def stable_lexsort(*keys: np.ndarray) -> np.ndarray:
    """Apply ``stable_argsort`` over multiple integer keys, with later keys breaking ties."""
    order = stable_argsort(keys[-1])
    for key in reversed(keys[:-1]):
        order = order[stable_argsort(key[order])]
    return order


def split_by_cost(costs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split a sequence into ranges that cost at most ``STRIP_BUDGET`` or hold a single element."""
    cumulative_costs = np.concatenate([[0], np.cumsum(costs)])
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            np.searchsorted(
                cumulative_costs, cumulative_costs[start] + STRIP_BUDGET, "right"
            )
            - 1,
        )
        yield start, stop
        start = stop
