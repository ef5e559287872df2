"""Caching of token ids for short pieces of text, which recur frequently in a corpus."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

from cartreel.llm.arrays import RaggedArray, sliding_uint64, hash_rows, slices

# A key is three 64-bit words that hold up to 23 bytes of a piece, plus its length.
_MAX_KEY_BYTES = 23
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PIECES_PER_CALL = 1 << 14


class PieceTable:
    """An open-addressing hash table that maps each piece to its insertion index.

    Keys contain the piece's bytes, so lookups have no false positives. A piece that is too long
    for a key, or is added when the table is full, is assigned an index but cannot be looked up.
    """

    def __init__(self, keys: np.ndarray, slots: np.ndarray) -> None:
        self.keys, self.slots = keys, slots

    @staticmethod
    def empty(capacity: int) -> PieceTable:
        slots = np.full(2 << max(capacity - 1, 0).bit_length(), -1, np.int32)
        return PieceTable(np.zeros((0, 3), np.uint64), slots)

    def find(self, pieces: RaggedArray) -> np.ndarray:
        """Return the index of each piece, or -1 if it is not found."""
        return self.slots[self._probe(_keys(pieces))]

    def add(self, pieces: RaggedArray) -> None:
        """Insert pieces, which must be distinct and not already in the table."""
        entries = len(self.keys) + np.flatnonzero(pieces.lengths <= _MAX_KEY_BYTES)
        entries = entries[entries < len(self.slots) // 2]
        self.keys = np.concatenate([self.keys, _keys(pieces)])
        while len(entries):
            slots = self._probe(self.keys[entries])
            self.slots[slots] = entries
            entries = entries[self.slots[slots] != entries]

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot by linear probing, or the first empty slot if it is absent."""
        mask = len(self.slots) - 1
        slots = (hash_rows(keys) & np.uint64(mask)).astype(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            entries = self.slots[slots[pending]]
            pending = pending[entries >= 0]
            entries = entries[entries >= 0]
            diff = self.keys.take(entries, axis=0) ^ keys.take(pending, axis=0)
            pending = pending[diff[:, 0] | diff[:, 1] | diff[:, 2] != 0]
            slots[pending] = (slots[pending] + 1) & mask
        return slots


def _keys(pieces: RaggedArray) -> np.ndarray:
    words = sliding_uint64(pieces.values, 24)
    starts = pieces.offsets[:-1]
    lengths = pieces.lengths
    keys = np.empty((len(pieces), 3), np.uint64)
    for i, max_bytes in enumerate((8, 8, 7)):
        keys[:, i] = (
            words[starts + 8 * i]
            & _LOW_BYTE_MASKS[np.clip(lengths - 8 * i, 0, max_bytes)]
        )
    keys[:, 2] |= np.minimum(lengths, 255).astype(np.uint64) << 56
    return keys


class PieceCache:
    """Encodes pieces and caches the results, clearing the cache at about ``capacity`` entries."""

    def __init__(
        self, encode_fn: Callable[[list[str]], RaggedArray], capacity: int
    ) -> None:
        self._encode, self._capacity = encode_fn, capacity
        self._forget()

    def _forget(self) -> None:
        self._table, self._ids = PieceTable.empty(
            self._capacity
        ), RaggedArray.from_lists([])

    def encode(self, pieces: RaggedArray) -> RaggedArray:
        """Return the token ids of each piece."""
        if (
            len(self._ids) >= self._capacity
            or len(self._ids.values) >= 8 * self._capacity
        ):
            self._forget()
        distinct, codes = pieces.distinct()
        entries = self._table.find(distinct)
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._ids) + np.arange(len(misses))
        new_pieces = distinct.take(misses)
        new_ids = RaggedArray.from_lists([])
        strings = new_pieces.to_strings()
        for chunk in slices(len(strings), _PIECES_PER_CALL):
            new_ids += self._encode(strings[chunk])
        self._table.add(new_pieces)
        self._ids += new_ids
        return self._ids.take(entries).take(codes)


def load_plain_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a ``tokenizers`` model from JSON, with truncation and padding disabled."""
    # Avoid oversubscription: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_each(tokenizer: Tokenizer, strings: list[str]) -> RaggedArray:
    """Return the token ids of each string, without adding special tokens."""
    encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return RaggedArray.from_lists([encoding.ids for encoding in encodings])
