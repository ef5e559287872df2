"""An exact set containment join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Token ids are assigned from rarest to most frequent, and every set is sorted by token id. If a block
contains ``o`` of a template's ``m`` tokens, it passes three filters:

- Prefix filter: it contains one of the template's first ``m - o + 1`` tokens, so only those are
  indexed.
- Length filter: it has at least ``o`` tokens.
- Positional filter: both sets have enough tokens left after their last shared prefix token.

The remaining candidate pairs are verified against the rest of the template.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cartreel.functions.numbers import as_fraction
from cartreel.kernels.layout import stable_argsort
from cartreel.llm.arrays import (
    RaggedArray,
    expand_counts,
    find_sorted,
    run_offsets,
    slice_by_budget,
)

_TOKENS_PER_STEP = 1 << 20


class Matches(NamedTuple):
    """Matched block and template indices, with the fraction of template tokens in each block."""

    blocks: np.ndarray
    templates: np.ndarray
    containments: np.ndarray


class PrefixIndex:
    """An inverted index of template prefixes for a fixed containment threshold.

    Templates must be non-empty sets drawn from a vocabulary of ``n_tokens`` tokens.
    """

    def __init__(
        self, templates: Sequence[Collection[int]], n_tokens: int, threshold: float
    ):
        self._sets = RaggedArray.from_lists(
            [sorted(set(tokens)) for tokens in templates], np.int64
        )
        self._n_tokens, self._sizes = n_tokens, self._sets.lengths
        self._needs = np.array(
            [math.ceil(as_fraction(threshold) * int(m)) for m in self._sizes]
        )
        template_ids, positions = expand_counts(self._sizes - self._needs + 1)
        tokens = self._sets.values[self._sets.offsets[template_ids] + positions]
        order = stable_argsort(tokens)
        self._postings = RaggedArray.from_lengths(
            template_ids[order], np.bincount(tokens, minlength=n_tokens)
        )
        self._places = positions[order]
        self._costs = np.bincount(tokens, self._sizes[template_ids], n_tokens).astype(
            np.int64
        )

    @property
    def indexed(self) -> np.ndarray:
        """A mask of the tokens that occur in any prefix. A block with none of them cannot match."""
        return self._costs > 0

    def join(self, blocks: RaggedArray) -> Iterator[Matches]:
        """Yield batches of all block and template pairs that meet the threshold."""
        costs = RaggedArray(self._costs[blocks.values], blocks.offsets).sums()
        for chunk in slice_by_budget(np.append(0, np.cumsum(costs)), _TOKENS_PER_STEP):
            matches = self._probe(blocks.take(np.arange(chunk.start, chunk.stop)))
            yield matches._replace(blocks=matches.blocks + chunk.start)

    def _probe(self, blocks: RaggedArray) -> Matches:
        token_block_ids, positions = expand_counts(blocks.lengths)
        token_idx, posting_offsets = expand_counts(
            self._postings.lengths[blocks.values]
        )
        posting_idx = self._postings.offsets[blocks.values[token_idx]] + posting_offsets
        length_mask = (
            blocks.lengths[token_block_ids[token_idx]]
            >= self._needs[self._postings.values[posting_idx]]
        )
        token_idx = token_idx[length_mask]
        posting_idx = posting_idx[length_mask]

        pair_keys = (
            token_block_ids[token_idx] * len(self._sets)
            + self._postings.values[posting_idx]
        )
        order = stable_argsort(pair_keys)
        bounds = run_offsets(pair_keys[order])
        overlap = np.diff(bounds)
        last_idx = order[bounds[1:] - 1]
        token_idx = token_idx[last_idx]
        posting_idx = posting_idx[last_idx]
        block_ids = token_block_ids[token_idx]
        template_ids = self._postings.values[posting_idx]
        template_remaining = self._sizes[template_ids] - self._places[posting_idx] - 1
        block_remaining = blocks.lengths[block_ids] - positions[token_idx] - 1
        is_candidate = (
            overlap + np.minimum(template_remaining, block_remaining)
            >= self._needs[template_ids]
        )

        pair_idx, offsets_from_end = expand_counts(template_remaining * is_candidate)
        tokens = self._sets.values[
            self._sets.offsets[template_ids[pair_idx] + 1] - 1 - offsets_from_end
        ]
        block_token_keys = token_block_ids * self._n_tokens + blocks.values
        is_present = (
            find_sorted(block_token_keys, block_ids[pair_idx] * self._n_tokens + tokens)
            >= 0
        )
        overlap = overlap + np.bincount(pair_idx[is_present], minlength=len(overlap))
        is_match = overlap >= self._needs[template_ids]
        return Matches(
            block_ids[is_match],
            template_ids[is_match],
            (overlap / self._sizes[template_ids])[is_match],
        )
