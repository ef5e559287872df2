"""Approximate substring matching using the bit-parallel edit distance algorithm of Myers (1999)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np

WORD_BITS = 64

# A bit vector: an arbitrary-width Python int, or one 64-bit word per search when vectorized.
Bits = int | np.ndarray


def _iter_distances(
    match_masks: Iterable[Bits], length: Bits, all_ones: Bits
) -> Iterator[Bits]:
    """Yield, for each text position, the minimum edit distance of any substring ending there.

    ``match_masks`` holds one bitmask per text byte, marking where that byte occurs in the pattern.
    """
    vert_pos = all_ones
    vert_neg = all_ones ^ all_ones
    distance = length
    top_bit = length - 1
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> top_bit & 1) - (horiz_neg >> top_bit & 1)
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_ones
        vert_neg = horiz_pos & diag_zero & all_ones
        yield distance


def substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum byte edit distance from a non-empty pattern to any substring of ``text``."""
    masks = [0] * 256
    for position, byte in enumerate(pattern):
        masks[byte] |= 1 << position
    length = len(pattern)
    return min(
        _iter_distances(map(masks.__getitem__, text), length, (1 << length) - 1),
        default=length,
    )


def substring_distances(
    patterns: np.ndarray,
    lengths: np.ndarray,
    pattern_indices: np.ndarray,
    texts: np.ndarray,
) -> np.ndarray:
    """Compute ``substring_distance`` for pattern ``pattern_indices[i]`` and row ``i`` of ``texts``.

    Pattern ``j`` is the first ``lengths[j]`` bytes (1 to 64) of row ``j`` of ``patterns``.
    """
    masks = np.zeros(256 * len(patterns), np.uint64)
    for position in range(int(lengths.max())):
        active_patterns = np.flatnonzero(lengths > position)
        masks[256 * active_patterns + patterns[active_patterns, position]] |= np.uint64(
            1 << position
        )
    length = lengths[pattern_indices].astype(np.uint64)
    mask_offsets = 256 * pattern_indices
    all_ones = np.uint64(2**WORD_BITS - 1) >> (WORD_BITS - length)
    match_masks = (masks[mask_offsets + column] for column in texts.T)
    return reduce(
        np.minimum, _iter_distances(match_masks, length, all_ones), length
    ).astype(np.int64)
