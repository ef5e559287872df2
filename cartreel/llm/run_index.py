"""A run-length Burrows-Wheeler transform (BWT) index with streaming matching statistics.

The index stores one entry per run of equal symbols in the BWT, and suffix array samples only at
the two ends of each run (Gagie, Navarro and Prezza, 2018). Matching statistics follow Boucher et
al. (2021): extend a match to the left while the BWT symbol matches, and otherwise jump to the
nearest run boundary above or below, whichever has the longer common prefix with the pattern.

One index holds many small collections of strings. Each collection has its own disjoint alphabet,
so a pattern only matches strings in the same collection.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartreel.kernels.layout import stable_argsort
from cartreel.llm.arrays import RaggedArray, run_start_mask, lengths_to_offsets

# Bytes are encoded as 1 to 256, and 0 is the string terminator.
_ALPHABET_SIZE = 257
_INITIAL_SORT_DEPTH = 4


class RunLengthIndex:
    """A run-length BWT index of ``strings``, each with a non-negative collection id."""

    def __init__(self, strings: RaggedArray, collection_ids: np.ndarray) -> None:
        text = _encode_letters(strings)
        symbols = (
            np.repeat((collection_ids * _ALPHABET_SIZE).astype(np.int32), text.lengths)
            + text.values
        )
        suffix_array = _build_suffix_array(text, symbols)
        bwt = symbols[suffix_array - 1]
        self._rows = len(symbols)
        self._longest = int(text.lengths.max())
        self._text = _Lookahead(text.values, self._longest)

        # A bit vector marks the rows where runs start, so a rank query finds a row's run.
        is_run_start = run_start_mask(bwt)
        bounds = np.append(np.flatnonzero(is_run_start), self._rows)
        padded = np.pad(is_run_start, (0, -len(is_run_start) % 64))
        self._marks = np.packbits(padded, bitorder="little").view(np.uint64)
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._marks)) - 1
        self._heads = bwt[bounds[:-1]]
        self._bounds = bounds
        self._first_samples = suffix_array[bounds[:-1]]
        self._last_samples = suffix_array[bounds[1:] - 1]

        # With the runs sorted by symbol, the prefix sums of their lengths give the LF mapping.
        self._by_symbol = stable_argsort(self._heads)
        starts = bounds[self._by_symbol]
        self._keys = self._heads[self._by_symbol].astype(np.int64) * self._rows + starts
        self._shifts = np.empty(len(starts), np.int32)
        self._shifts[self._by_symbol] = (
            lengths_to_offsets(np.diff(bounds)[self._by_symbol])[:-1] - starts
        )

    @property
    def runs(self) -> int:
        return len(self._heads)

    def matching_statistics(
        self, patterns: RaggedArray, collection_ids: np.ndarray
    ) -> RaggedArray:
        """Return the length of the longest match starting at each byte of each pattern.

        Each pattern is matched within its own collection. All patterns are processed together,
        from last byte to first.
        """
        codes = patterns.values.astype(np.uint16) + 1
        lookahead = _Lookahead(codes, self._longest)
        statistics = np.zeros(len(codes), np.int32)
        starts = patterns.offsets[:-1]
        positions = patterns.offsets[1:]
        alphabet_offsets = collection_ids * _ALPHABET_SIZE
        rows = match_lengths = np.zeros(len(patterns), np.int64)
        while (is_active := positions > starts).any():
            if not is_active.all():
                state = (starts, positions, alphabet_offsets, rows, match_lengths)
                starts, positions, alphabet_offsets, rows, match_lengths = (
                    array[is_active] for array in state
                )
            symbols = alphabet_offsets + codes[positions - 1]
            runs = self._run_of(rows)
            mismatches = np.flatnonzero(self._heads[runs] != symbols)
            new_rows = rows + self._shifts[runs]
            new_lengths = match_lengths + 1
            if len(mismatches):
                mismatch_state = (
                    symbols[mismatches],
                    rows[mismatches],
                    match_lengths[mismatches],
                )
                new_rows[mismatches], new_lengths[mismatches] = self._jump(
                    *mismatch_state, lookahead, positions[mismatches]
                )
            rows = new_rows
            match_lengths = new_lengths
            positions = positions - 1
            statistics[positions] = match_lengths
        return RaggedArray(statistics, patterns.offsets)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        bit_shifts = (~rows & 63).view(np.uint64)
        return self._runs_before[word_idx] + np.bitwise_count(
            self._marks[word_idx] << bit_shifts
        )

    def _jump(
        self,
        symbols: np.ndarray,
        rows: np.ndarray,
        match_lengths: np.ndarray,
        pattern: _Lookahead,
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """After a BWT mismatch, return the row and length of the best match starting with each symbol."""
        neighbor_idx = np.searchsorted(
            self._keys, symbols * self._rows + rows
        ) + np.array([[-1], [0]])
        above, below = runs = self._by_symbol.take(neighbor_idx, mode="clip")
        samples = np.concatenate(
            [self._last_samples[above], self._first_samples[below]]
        )
        limits = np.where(self._heads[runs] == symbols, match_lengths, -1).ravel()
        lcp = self._text.common(
            samples, pattern, np.concatenate([positions, positions]), limits
        )
        lcp_above, lcp_below = lcp.reshape(2, -1)
        best_run = np.where(lcp_above > lcp_below, above, below)
        best_row = np.where(
            lcp_above > lcp_below,
            self._bounds[best_run + 1] - 1,
            self._bounds[best_run],
        )
        return best_row + self._shifts[best_run], np.maximum(lcp_above, lcp_below) + 1


class _Lookahead:
    """Views of every suffix of a text: its first four codes as one word, and a full-length window."""

    def __init__(self, codes: np.ndarray, max_length: int) -> None:
        padded = np.pad(codes, (0, max_length + 4))
        self._words = np.ndarray(len(codes) + 1, "<u8", padded, strides=padded.strides)
        self._rows = sliding_window_view(padded, max_length)

    def common(
        self,
        positions: np.ndarray,
        other: _Lookahead,
        other_positions: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, capped at ``limits``."""
        diff_bits = self._words[positions] ^ other._words[other_positions]
        lcp = (np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 4).astype(
            np.int64
        )
        unresolved = np.flatnonzero((diff_bits == 0) & (limits > lcp))
        if len(unresolved):
            width = limits[unresolved].max() + 1
            differs = (
                self._rows[positions[unresolved], :width]
                != other._rows[other_positions[unresolved], :width]
            )
            differs[:, -1] = True
            lcp[unresolved] = differs.argmax(axis=1)
        return np.minimum(lcp, limits)


def _encode_letters(strings: RaggedArray) -> RaggedArray:
    return RaggedArray(
        strings.values.astype(np.uint16) + 1, strings.offsets
    ).terminated(0)


def _build_suffix_array(text: RaggedArray, symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes, up to the ends of their strings, by prefix doubling on those still tied."""
    size = len(symbols)
    keys = symbols.astype(np.int64)
    ends = np.repeat(text.offsets[1:].astype(np.int32), text.lengths)
    padded = np.pad(text.values, (0, _INITIAL_SORT_DEPTH))
    for depth in range(1, _INITIAL_SORT_DEPTH):
        keys *= _ALPHABET_SIZE
        keys += padded[depth : depth + size]
    suffixes = suffix_array = stable_argsort(keys)
    keys = keys[suffix_array]
    rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    depth = _INITIAL_SORT_DEPTH
    while len(rows):
        is_new_key = run_start_mask(keys)
        ranks[suffixes] = np.maximum.accumulate(rows * is_new_key)
        tied = np.flatnonzero(~(is_new_key & np.append(is_new_key[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        in_bounds = suffixes + depth < ends[suffixes]
        rows = rows[in_bounds]
        suffixes = suffixes[in_bounds]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        order = stable_argsort(keys)
        keys = keys[order]
        suffixes = suffixes[order]
        depth = 2 * depth
        suffix_array[rows] = suffixes
    return suffix_array
