"""Single-pass approximate matching of a batch of texts against whole or partial benchmark items.

An item that allows ``k`` errors is split into at least ``k + 1`` pieces, so by the pigeonhole
principle one piece must match exactly. A hash index finds all piece hits, and Myers' algorithm
verifies them. Most hits are false positives, so they are first verified hierarchically on small
groups of pieces: a true match has a hit for which every enclosing group of ``n`` pieces has fewer
than ``n`` errors (Navarro and Baeza-Yates, 1999).

Partial matches are represented as offsets into the item and are found from the same hits. A
*segment* (word n-gram) with two fewer errors than pieces contains an exact piece whose successor
has at most one error. A *remnant* (prefix plus suffix) contains the item's first or last piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cartreel.llm.arrays import (
    RaggedArray,
    run_start_mask,
    sliding_uint64,
    expand_counts,
    factorize,
    slices,
)
from cartreel.llm.edit_distance import (
    WORD_BITS,
    substring_distance,
    substring_distances,
)
from cartreel.llm.splitting import extract_masked_runs

EXTENTS = ("whole", "segment", "remnant")

_WHOLE, _SEGMENT, _REMNANT = range(3)
_GROUP_SIZES = (2, 6)
_HITS_PER_STEP = 1 << 14
_BYTES_PER_STEP = 1 << 17

# The 64-bit golden ratio constant used for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PartialMatchSettings:
    """Thresholds for reporting partial matches of an item.

    A segment is any run of ``words`` consecutive words. A remnant is the item with one contiguous
    span deleted: a verbatim prefix directly followed by a verbatim suffix, together covering at
    least ``remnant_share`` of the item's bytes and at least ``remnant_bytes``. Uncontaminated texts
    share short phrases with items by chance, so avoid setting any of these far below its default.
    """

    words: int = 13
    remnant_share: float = 1 / 3
    remnant_bytes: int = 30

    def __post_init__(self) -> None:
        if self.words < 2 or self.remnant_bytes < 16:
            raise ValueError(f"Unsupported quotes: {self}")


@dataclass(frozen=True)
class MatchTolerance:
    """Criteria for a text to match an item.

    Texts are compared as UTF-8 bytes after lowercasing ASCII letters and collapsing whitespace. A
    match may have ``error_rate`` edits per byte, rounded down. A segment may allow slightly fewer,
    depending on its number of pieces. If ``quotes`` is None, only whole items are matched.
    """

    error_rate: float = 0.1
    quotes: PartialMatchSettings | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1:
            raise ValueError(f"Unsupported tolerance: {self}")


class _Spans(NamedTuple):
    """Byte ranges in the concatenated items, each with its error budget."""

    starts: np.ndarray
    stops: np.ndarray
    budgets: np.ndarray

    def at(self, index: np.ndarray) -> _Spans:
        return _Spans(*(column[index] for column in self))


class _Hits(NamedTuple):
    """Piece hits: the piece index, the text index, and the text offset minus the item offset."""

    pieces: np.ndarray
    owners: np.ndarray
    shifts: np.ndarray

    def at(self, index: np.ndarray) -> _Hits:
        return _Hits(*(column[index] for column in self))


class _Match(NamedTuple):
    """A match between a text and an item. The smallest in tuple order is reported for each pair."""

    extent: int
    distance: int
    missing_bytes: int
    error_budget: int


# The best match so far, keyed by (text index, item index).
_BestMatches = dict[tuple[int, int], _Match]


class ItemMatcher:
    """Matcher that indexes the pieces and segments of non-blank ``item_id, text`` rows."""

    def __init__(self, table: pa.Table, tolerance: MatchTolerance) -> None:
        items = _normalize_texts(
            RaggedArray.from_binary(table["text"].combine_chunks())
        )
        non_blank = np.flatnonzero(items.lengths)
        self._quotes = tolerance.quotes
        self._items = items.take(non_blank)
        self._ids = table["item_id"].combine_chunks().take(non_blank)
        self._lengths, offsets = self._items.lengths, self._items.offsets
        budgets = (self._lengths * tolerance.error_rate).astype(np.int64)
        self._wholes = _Spans(offsets[:-1], offsets[1:], budgets)
        self._counts = budgets + 1
        if self._quotes:
            starts, stops = _word_ngram_spans(self._items, self._quotes.words)
            max_piece_bytes = np.full(len(budgets), self._quotes.remnant_bytes // 2)
            np.minimum.at(
                max_piece_bytes, self._items.owner(starts), (stops - starts) // 3
            )
            self._counts = np.maximum(
                self._counts, -(-self._lengths // max_piece_bytes)
            )

        item_idx, self._numbers = expand_counts(self._counts)
        piece_starts = (
            offsets[item_idx]
            + self._numbers * self._lengths[item_idx] // self._counts[item_idx]
        )
        self._item_of = item_idx
        self._edges = np.append(piece_starts, offsets[-1])
        self._words = sliding_uint64(self._items.values)
        self._index = _PieceIndex(self._words, self._edges)
        if self._quotes:
            end_pieces = np.searchsorted(self._edges, stops, "right") - 1
            piece_counts = end_pieces - np.searchsorted(self._edges, starts)
            max_errors = ((stops - starts) * tolerance.error_rate).astype(np.int64)
            self._segments = _Spans(
                starts, stops, np.minimum(max_errors, piece_counts - 2)
            )
            share_bytes = np.ceil(self._lengths * self._quotes.remnant_share).astype(
                np.int64
            )
            self._least_left = np.maximum(share_bytes, self._quotes.remnant_bytes)

    def search(
        self, batch: RaggedArray
    ) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
        """Return the text index and match details for every matching (text, item) pair."""
        texts, matches = _normalize_texts(batch), {}
        words = sliding_uint64(texts.values)
        for pieces, positions in self._index.hits(words):
            hits = _Hits(
                pieces, texts.owner(positions), positions - self._edges[pieces]
            )
            self._find_wholes(texts, hits, matches)
            if self._quotes:
                self._find_segments(texts, hits, matches)
                self._find_remnants(texts, words, hits, matches)
        text_idx, item_idx = np.array(list(matches), np.int64).reshape(-1, 2).T
        best = _Match(*np.array(list(matches.values()), np.int64).reshape(-1, 4).T)
        return text_idx, {
            "item_id": self._ids.take(item_idx),
            "distance": best.distance,
            "error_budget": best.error_budget,
            "extent": pa.array(EXTENTS).take(best.extent),
            "matched_bytes": self._lengths[item_idx] - best.missing_bytes,
            "item_bytes": self._lengths[item_idx],
        }

    def _find_wholes(
        self, texts: RaggedArray, hits: _Hits, matches: _BestMatches
    ) -> None:
        for size in _GROUP_SIZES:
            first_pieces = hits.pieces - self._numbers[hits.pieces] % size
            counts = np.minimum(
                size,
                self._counts[self._item_of[first_pieces]] - self._numbers[first_pieces],
            )
            hits = hits.at(
                self._nearly_at(texts, self._groups(first_pieces, counts), hits.shifts)
            )
        self._verify(
            texts, _WHOLE, self._wholes.at(self._item_of[hits.pieces]), hits, matches
        )

    def _find_segments(
        self, texts: RaggedArray, hits: _Hits, matches: _BestMatches
    ) -> None:
        hits = hits.at(
            self._numbers[hits.pieces] + 1 < self._counts[self._item_of[hits.pieces]]
        )
        pairs = self._groups(hits.pieces, np.full(len(hits.pieces), 2))
        hits = self._unsettled(
            hits.at(self._nearly_at(texts, pairs, hits.shifts)), _SEGMENT, matches
        )
        lows = np.searchsorted(self._segments.stops, self._edges[hits.pieces + 2])
        highs = np.searchsorted(
            self._segments.starts, self._edges[hits.pieces], "right"
        )
        hit_idx, offsets = expand_counts(np.maximum(highs - lows, 0))
        for chunk in slices(len(hit_idx), _HITS_PER_STEP):
            spans = self._segments.at(lows[hit_idx[chunk]] + offsets[chunk])
            chunk_hits = hits.at(hit_idx[chunk])
            is_candidate = self._nearly_at(texts, spans, chunk_hits.shifts)
            self._verify(
                texts,
                _SEGMENT,
                spans.at(is_candidate),
                chunk_hits.at(is_candidate),
                matches,
            )

    def _find_remnants(
        self, texts: RaggedArray, words: np.ndarray, hits: _Hits, matches: _BestMatches
    ) -> None:
        """Record remnant matches.

        The prefix or the suffix makes up at least half of a remnant, so comparing eight bytes is a
        cheap prefilter.
        """
        items = self._item_of[hits.pieces]
        ordinals = self._numbers[hits.pieces]
        (starts, stops, _), half_lengths = (
            self._wholes.at(items),
            self._least_left[items] // 2,
        )
        prefix_check = ordinals == 0, starts + half_lengths - 8, 1
        suffix_check = ordinals == self._counts[items] - 1, stops - half_lengths, -1
        for at_boundary, positions, direction in (prefix_check, suffix_check):
            item_words = self._words[np.clip(positions, 0, len(self._words) - 1)]
            text_words = words[np.clip(positions + hits.shifts, 0, len(words) - 1)]
            candidates = self._unsettled(
                hits.at(at_boundary & (item_words == text_words)), _REMNANT, matches
            )
            for item, text_idx, shift in zip(
                self._item_of[candidates.pieces], *candidates[1:]
            ):
                bounds = (
                    self._items.offsets[item : item + 2]
                    + shift
                    - texts.offsets[text_idx]
                )
                window = texts[text_idx][slice(*np.maximum(bounds, 0))]
                length = _remnant_length(
                    *(b.tobytes()[::direction] for b in (self._items[item], window))
                )
                if length >= self._least_left[item]:
                    _update_best_match(
                        matches,
                        text_idx,
                        item,
                        _Match(_REMNANT, 0, self._lengths[item] - length, 0),
                    )

    def _unsettled(self, hits: _Hits, extent: int, matches: _BestMatches) -> _Hits:
        """Drop hits whose (text, item) pair already has a more complete match than ``extent``."""
        existing = map(matches.get, zip(hits.owners, self._item_of[hits.pieces]))
        return hits.at(
            np.array(
                [match is None or match.extent >= extent for match in existing], bool
            )
        )

    def _groups(self, first_pieces: np.ndarray, counts: np.ndarray) -> _Spans:
        return _Spans(
            self._edges[first_pieces], self._edges[first_pieces + counts], counts - 1
        )

    def _nearly_at(
        self, texts: RaggedArray, spans: _Spans, shifts: np.ndarray
    ) -> np.ndarray:
        """Check if each span's first ``WORD_BITS`` bytes match at its shift within its budget."""
        if not len(shifts):
            return np.zeros(0, bool)
        unique_idx, pattern_idx = factorize(spans.starts)
        starts, stops, _ = spans.at(unique_idx)
        lengths = np.minimum(stops - starts, WORD_BITS)
        padding = min(spans.budgets.max(), WORD_BITS)
        patterns = self._items.values.take(
            starts[:, None] + np.arange(lengths.max()), mode="clip"
        )
        width = min(lengths.max() + 2 * padding, len(texts.values))
        window_starts = np.clip(
            spans.starts + shifts - padding, 0, len(texts.values) - width
        )
        windows = sliding_window_view(texts.values, width)[window_starts]
        return (
            substring_distances(patterns, lengths, pattern_idx, windows)
            <= spans.budgets
        )

    def _verify(
        self,
        texts: RaggedArray,
        extent: int,
        spans: _Spans,
        hits: _Hits,
        matches: _BestMatches,
    ) -> None:
        """Verify the spans against their candidate text windows, merging windows that overlap."""
        order = np.lexsort((hits.shifts, spans.starts, hits.owners))
        (starts, stops, budgets), (pieces, text_idx, shifts) = spans.at(order), hits.at(
            order
        )
        window_starts = np.maximum(starts + shifts - budgets, texts.offsets[text_idx])
        window_stops = np.minimum(stops + shifts + budgets, texts.offsets[text_idx + 1])
        is_new_window = run_start_mask(text_idx, starts) | (
            window_starts > np.roll(window_stops, 1)
        )
        for first, end in pairwise(
            [*np.flatnonzero(is_new_window), len(is_new_window)]
        ):
            pattern = self._items.values[starts[first] : stops[first]].tobytes()
            window = texts.values[
                window_starts[first] : window_stops[end - 1]
            ].tobytes()
            distance = 0 if pattern in window else substring_distance(pattern, window)
            if distance <= budgets[first]:
                item = self._item_of[pieces[first]]
                match = _Match(
                    extent, distance, self._lengths[item] - len(pattern), budgets[first]
                )
                _update_best_match(matches, text_idx[first], item, match)


class _PieceIndex:
    """Index of pieces keyed by up to their first eight bytes, with a hash bitmap as a prefilter."""

    def __init__(self, words: np.ndarray, boundaries: np.ndarray) -> None:
        key_sizes = np.minimum(np.diff(boundaries), 8)
        self._classes = []
        self._last_offsets = np.diff(boundaries) - key_sizes
        self._lasts = words[boundaries[:-1] + self._last_offsets]
        self._masks = np.uint64(2**64 - 1) >> (64 - 8 * key_sizes).astype(np.uint64)
        keys = words[boundaries[:-1]] & self._masks
        hash_bits = len(key_sizes).bit_length() + 5
        self._shift = np.uint64(64 - hash_bits)
        self._filter = np.zeros(1 << hash_bits, bool)
        self._filter[keys * _MULTIPLIER >> self._shift] = True
        self._pieces = np.lexsort((keys, key_sizes))
        for start, stop in pairwise(
            np.searchsorted(key_sizes[self._pieces], np.arange(1, 10))
        ):
            if len(pieces := self._pieces[start:stop]):
                self._classes.append((self._masks[pieces[0]], start, keys[pieces]))

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded chunks of pieces and positions whose first and last eight bytes match."""
        for mask, start, keys in self._classes:
            word_chunks = slices(len(words), _BYTES_PER_STEP)
            prefiltered = (
                chunk.start + self._passing(words[chunk] & mask)
                for chunk in word_chunks
            )
            positions = np.concatenate([np.zeros(0, np.int64), *prefiltered])
            text_keys = words[positions] & mask
            lows = np.searchsorted(keys, text_keys)
            highs = np.searchsorted(keys, text_keys, "right")
            candidates = RaggedArray.from_lengths(positions, highs - lows)
            for hit_chunk in slices(candidates.offsets[-1], _HITS_PER_STEP):
                flat_idx = np.arange(hit_chunk.start, hit_chunk.stop)
                pos_idx = candidates.owner(flat_idx)
                pieces = self._pieces[
                    start + lows[pos_idx] + flat_idx - candidates.offsets[pos_idx]
                ]
                suffix_starts = np.minimum(
                    positions[pos_idx] + self._last_offsets[pieces], len(words) - 1
                )
                suffix_matches = (
                    words[suffix_starts] ^ self._lasts[pieces]
                ) & mask == 0
                yield pieces[suffix_matches], positions[pos_idx[suffix_matches]]

    def _passing(self, keys: np.ndarray) -> np.ndarray:
        keys *= _MULTIPLIER
        keys >>= self._shift
        return np.flatnonzero(self._filter.take(keys.view(np.int64)))


def _normalize_texts(texts: RaggedArray) -> RaggedArray:
    normalized = [b" ".join(text.lower().split()) for text in texts.to_bytes()]
    return RaggedArray.from_binary(pa.array(normalized, pa.large_binary()))


def _word_ngram_spans(items: RaggedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of every n-gram of ``words`` words within an item."""
    tokens, starts = extract_masked_runs(items, items.values != ord(" "))
    stops = (starts + tokens.lengths)[words - 1 :]
    same_item = items.owner(starts[: len(stops)]) == items.owner(stops - 1)
    return starts[: len(stops)][same_item], stops[same_item]


def _remnant_length(item: bytes, text: bytes) -> int:
    """Return the length of the longest prefix of ``text`` that is an item prefix plus suffix."""
    prefix_len = len(commonprefix([item, text]))
    return max(
        stop
        for stop in range(prefix_len, len(text) + 1)
        if item.endswith(text[prefix_len:stop])
    )


def _update_best_match(
    matches: _BestMatches, text_idx: int, item_idx: int, match: _Match
) -> None:
    matches[text_idx, item_idx] = min(matches.get((text_idx, item_idx), match), match)
