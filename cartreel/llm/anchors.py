"""Compute anchors: short keys that identical text windows are guaranteed to share.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash over its substrings of
about half the window length. Adjacent windows usually share an anchor, so a text has far fewer
anchors than windows. Text whose anchors occur nowhere else cannot be part of a duplicate span.
"""

from __future__ import annotations

import numpy as np

from cartreel.llm.arrays import (
    RaggedArray,
    run_start_mask,
    sliding_uint64,
    expand_counts,
    slices,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_STEP = 1 << 15


def find_anchor_runs(
    texts: RaggedArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group all windows of ``length`` bytes into short runs that share an anchor.

    Returns each run's anchor, the position of its first window, and its number of windows.
    """
    ngram_size = max((length - 1) // 2, 1)
    max_run = length - ngram_size + 1
    n_windows = max(len(texts.values) - length + 1, 0)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    prev_hash = None
    for chunk in slices(n_windows, _WINDOWS_PER_STEP):
        min_hashes = _sliding_min_hashes(
            texts.values[chunk.start : chunk.stop + length - 1], ngram_size, max_run
        )
        run_starts = np.flatnonzero(run_start_mask(min_hashes))[
            int(min_hashes[0] == prev_hash) :
        ]
        starts.append(chunk.start + run_starts)
        anchors.append(min_hashes[run_starts])
        prev_hash = min_hashes[-1]
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    # Drop windows that cross a text boundary, and split the long runs produced by periodic text.
    text_starts = texts.offsets[texts.offsets < n_windows]
    insert_idx = np.searchsorted(starts, text_starts, "right")
    starts = np.insert(starts, insert_idx, text_starts)
    anchors = np.insert(anchors, insert_idx, anchors[insert_idx - 1])
    limits = texts.offsets[texts.owner(starts) + 1] - length + 1
    counts = np.maximum(
        np.minimum(np.append(starts[1:], n_windows), limits) - starts, 0
    )
    run_idx, chunk = expand_counts(-(-counts // max_run))
    offsets = chunk * max_run
    return (
        anchors[run_idx],
        starts[run_idx] + offsets,
        np.minimum(counts[run_idx] - offsets, max_run),
    )


def _sliding_min_hashes(content: np.ndarray, ngram_size: int, span: int) -> np.ndarray:
    """Hash each ``ngram_size``-byte substring and return the rolling minimum over ``span`` hashes."""
    words = sliding_uint64(content) & np.uint64((1 << 8 * min(ngram_size, 8)) - 1)
    words *= _ODD_MULTIPLIER
    words ^= words >> 32
    hashes = np.zeros(len(content) - ngram_size + 1, np.uint64)
    for offset in (*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes
