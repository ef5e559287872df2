"""Compressed integer sequences with vectorized, in-place random access.

Both encodings are stored as plain arrays of 64-bit words, which may be views of a memory-mapped
file.
"""

from __future__ import annotations

import numpy as np

from cartreel.llm.arrays import lengths_to_offsets


class PackedInts:
    """Integers bit-packed at the minimum width for their range, up to 56 bits each."""

    def __init__(self, words: np.ndarray) -> None:
        self.width, self._least = words[:2].view(np.int64).tolist()
        payload = words[2:].view(np.uint8)
        self._windows = np.ndarray(len(payload) - 7, "<i8", payload, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        """Bit-pack the values. If ``width`` is given, store only that many low bits of each."""
        base = int(values.min()) if width is None and len(values) else 0
        deltas = (values - base).astype("<i8")
        width = int(deltas.max(initial=0)).bit_length() if width is None else width
        byte_rows = deltas.view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(byte_rows, axis=1, count=width, bitorder="little")
        return np.concatenate(
            [np.array([width, base]).view(np.uint64), _pack_bits(bits.ravel())]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_pos = positions * self.width
        return (
            self._windows[bit_pos >> 3] >> (bit_pos & 7) & (1 << self.width) - 1
        ) + self._least


class EliasFano:
    """Elias-Fano encoding of a sorted sequence, using about ``2 + log2(mean gap)`` bits per value.

    The low bits of the values are bit-packed. The high bits are unary-coded: each possible high
    part (bucket) starts with a zero, followed by a one for every value in that bucket.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._high_parts, low_words = words[:2].tolist()
        self._lows = PackedInts(words[2 : 2 + low_words])
        self._highs = words[2 + low_words :]
        ranks = lengths_to_offsets(np.bitwise_count(self._highs))
        self._before_word = {True: ranks, False: 64 * np.arange(len(ranks)) - ranks}

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        num_buckets = (max_value >> width) + 1
        highs = np.zeros(count + num_buckets + 2, np.uint8)
        highs[(values >> width) + np.arange(1, count + 1)] = 1
        lows = PackedInts.encode(values, width)
        header = np.array([num_buckets, len(lows)], np.uint64)
        return np.concatenate([header, lows, _pack_bits(highs)])

    def __len__(self) -> int:
        return int(self._before_word[True][-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        highs = self._select(True, positions) - positions - 1
        return highs << self._lows.width | self._lows[positions]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        highs = np.minimum(targets >> self._lows.width, self._high_parts)
        lows = targets & (1 << self._lows.width) - 1
        buckets = np.stack([highs, highs + 1])
        starts, stops = self._select(False, buckets) - buckets
        is_exact = np.zeros(len(targets), bool)
        pending = np.flatnonzero(starts < stops)
        while len(pending):
            start = starts[pending]
            stop = stops[pending]
            target_low = lows[pending]
            mid = (start + stop) >> 1
            mid_low = self._lows[mid]
            is_exact[pending[mid_low == target_low]] = True
            starts[pending] = start = np.where(mid_low < target_low, mid + 1, start)
            stops[pending] = stop = np.where(mid_low < target_low, stop, mid)
            pending = pending[start < stop]
        return starts, is_exact

    def _select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the one or zero bits with the given ranks.

        Only the words between the lowest and highest rank are read.
        """
        if not ranks.size:
            return ranks
        rank_index = self._before_word[bit]
        first, last = (
            np.searchsorted(rank_index, [ranks.min(), ranks.max()], "right") - 1
        )
        words = self._highs[first : last + 1]
        bits = np.unpackbits(
            (words if bit else ~words).view(np.uint8), bitorder="little"
        )
        return np.flatnonzero(bits.view(bool))[ranks - rank_index[first]] + 64 * first


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into words, adding a padding word so that any 8-byte read stays in bounds."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(
        np.uint64
    )
