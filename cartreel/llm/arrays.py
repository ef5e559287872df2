"""Flat NumPy layouts for batches of texts or lists, and vectorized indexing helpers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from cartreel.kernels.layout import stable_argsort


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists in a flat array: list ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_lengths(values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return RaggedArray(values, lengths_to_offsets(lengths))

    @staticmethod
    def from_lists(
        lists: Sequence[Sequence[int]], dtype: type = np.int32
    ) -> RaggedArray:
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return RaggedArray.from_lengths(
            np.fromiter(chain.from_iterable(lists), dtype), lengths
        )

    @staticmethod
    def from_binary(
        strings: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """Return a view of the bytes of an Arrow string array, treating nulls as empty."""
        strings = strings.cast(pa.large_binary())
        if strings.null_count:
            strings = strings.fill_null(b"")
        if not len(strings):
            return RaggedArray.from_lists([], dtype)
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)

    @staticmethod
    def from_slices(
        values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Copy possibly overlapping slices of ``values`` into a new ragged array."""
        starts = starts.astype(np.int64)
        lengths = lengths.astype(np.int64)
        views = pa.LargeListViewArray.from_arrays(starts, lengths, values)
        return RaggedArray.from_lengths(views.flatten().to_numpy(), lengths)

    @staticmethod
    def concatenate(arrays: Sequence[RaggedArray]) -> RaggedArray:
        values = np.concatenate([array.values for array in arrays])
        return RaggedArray.from_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __add__(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the list that contains each position in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def merge(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate lists ``group_offsets[i]:group_offsets[i + 1]`` into output list ``i``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def terminated(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to each list."""
        values = np.insert(self.values, self.offsets[1:], value)
        return RaggedArray(values, self.offsets + np.arange(len(self.offsets)))

    def take(self, indices: np.ndarray) -> RaggedArray:
        return RaggedArray.from_binary(
            self.to_binary().take(indices), self.values.dtype
        )

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Dictionary-encode the lists, returning the distinct lists and each list's index in them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            RaggedArray.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each list."""
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_bytes(self) -> list[bytes]:
        return self.to_binary().to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self.to_bytes()), np.uint64, len(self)
        )

    def to_strings(self) -> list[str]:
        return (
            self.to_binary()
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``i, j`` with ``0 <= j < counts[i]``, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )


def slices(count: int, size: int) -> Iterator[slice]:
    """Split ``count`` items into consecutive slices of at most ``size`` items."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def slice_by_budget(offsets: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices of lists totaling at most ``budget`` values. A longer list gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and the dense rank of every key."""
    order = stable_argsort(keys)
    is_first = run_start_mask(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_first) - 1
    return order[is_first], ranks


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[positions] == keys, positions, -1)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including ``padding`` trailing zeros."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Hash each row of a matrix of 64-bit words."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes = splitmix64(hashes ^ column)
    return hashes


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array with the length of the first given field. Omitted fields are zero."""
    table = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        table[name] = values
    return table
