"""Vectorized XXH64 hashing of many slices of one buffer.

The overhead of a library call per slice is several times the cost of the hash itself. Slices
shorter than one XXH64 stripe, which includes nearly all shingles, are therefore hashed with NumPy.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

from cartreel.llm.arrays import sliding_uint64

# The five primes of the XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)

_STRIPE_BYTES = 32


def xxh64_slices(
    buffer: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each slice of ``sizes[i]`` bytes at ``starts[i]``."""
    hashes = np.empty(len(starts), np.uint64)
    words = sliding_uint64(buffer)
    size_classes = np.minimum(sizes, _STRIPE_BYTES).astype(np.uint8)
    for size in range(_STRIPE_BYTES):
        if len(indices := np.flatnonzero(size_classes == size)):
            hashes[indices] = _hash_short_slices(
                buffer, words, starts[indices], size, seed
            )
    indices = np.flatnonzero(size_classes == _STRIPE_BYTES)
    view = memoryview(buffer)
    bounds = zip(starts[indices].tolist(), (starts[indices] + sizes[indices]).tolist())
    hashes[indices] = [
        xxh64_intdigest(view[start:stop], seed) for start, stop in bounds
    ]
    return hashes


def _hash_short_slices(
    buffer: np.ndarray, words: np.ndarray, starts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), _P5) + np.uint64(seed + size)
    for offset in range(0, size - 7, 8):
        lane = _rotate_left(words[starts + offset] * _P2, 31) * _P1
        state = _rotate_left(state ^ lane, 27) * _P1 + _P4
    if size & 4:
        lane = (words[starts + (size & ~7)] & 0xFFFFFFFF) * _P1
        state = _rotate_left(state ^ lane, 23) * _P2 + _P3
    for offset in range(size & ~3, size):
        state = _rotate_left(state ^ buffer[starts + offset] * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
