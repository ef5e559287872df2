"""Split batches of UTF-8 texts into words or byte-level BPE pre-tokens."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np

from cartreel.llm.arrays import RaggedArray, run_start_mask

# The byte-level BPE pre-tokenization regex, implemented by ``pre_token_starts``.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SPACE_BYTE = ord(" ")


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase the ASCII letters in each text."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return RaggedArray(
        texts.values | (is_upper.view(np.uint8) * np.uint8(32)), texts.offsets
    )


def split_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split on ASCII whitespace, returning the words and each text's offset into them."""
    content = texts.values
    words, starts = extract_masked_runs(
        texts, (content != _SPACE_BYTE) & (content - np.uint8(ord("\t")) > 4)
    )
    return words, np.searchsorted(starts, texts.offsets)


def lookup_byte_flags(texts: RaggedArray, flag_table: np.ndarray) -> np.ndarray:
    """Map every byte through a 256-entry boolean lookup table."""
    return np.frombuffer(bytearray(texts.values).translate(flag_table.tobytes()), bool)


def extract_masked_runs(
    texts: RaggedArray, mask: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the maximal runs of bytes selected by ``mask`` and their start offsets in the batch."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:])
    return RaggedArray.from_lengths(texts.values[mask], ends + 1 - starts), starts


def build_character_classes(match_chars: Callable[[str, str], str]) -> np.ndarray:
    """Classify every code point using a tokenizer library's Unicode tables.

    Libraries differ in the Unicode version they support. ``match_chars(pattern, text)`` must return
    the characters of ``text`` matched by the library's own regex engine.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        classes[
            np.frombuffer(match_chars(pattern, all_chars).encode("utf-32-le"), "<u4")
        ] = char_class
    return classes


def pre_token_starts(texts: RaggedArray, classes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where a ``SPLIT_PATTERN`` match starts, plus a trailing True.

    A text may begin or end mid-character, which affects only the adjacent boundaries.
    """
    content = texts.values
    byte_classes = _byte_classes(texts, classes)
    is_text_boundary = np.zeros(len(content) + 3, bool)
    is_text_boundary[texts.offsets] = True
    is_start = np.append(run_start_mask(byte_classes), True) | is_text_boundary[:-2]

    # Split off the last whitespace character before non-whitespace. A space joins the next token.
    is_space = byte_classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1 : max(len(content), 1)]
    )
    is_start[last_spaces + 1] = content[last_spaces] != _SPACE_BYTE
    for _ in range(2):
        last_spaces -= content[last_spaces] & 0xC0 == 0x80
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero(content == ord("'"))
    apostrophes = apostrophes[is_start[apostrophes]]
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[content[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def split_at_boundaries(
    texts: RaggedArray, is_start: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Split at the flagged bytes, returning the pieces and each text's offset into them."""
    offsets = np.flatnonzero(is_start)
    return RaggedArray(texts.values, offsets), np.searchsorted(offsets, texts.offsets)


def _byte_classes(texts: RaggedArray, classes: np.ndarray) -> np.ndarray:
    """Return, for every byte, the class of the character it belongs to."""
    content = texts.values
    ascii_classes = classes[:128].tobytes() + bytes([_OTHER] * 128)
    byte_classes = np.frombuffer(bytearray(content).translate(ascii_classes), np.uint8)
    lead_positions = np.flatnonzero(content >= 0xC0)
    widths = 2 + (content[lead_positions] >= 0xE0) + (content[lead_positions] >= 0xF0)
    is_complete = (
        lead_positions + widths <= texts.offsets[texts.owner(lead_positions) + 1]
    )
    for width in (2, 3, 4):
        starts = lead_positions[is_complete & (widths == width)]
        code_points = (content[starts] & (0x7F >> width)).astype(np.int64)
        for offset in range(1, width):
            code_points = code_points << 6 | content[starts + offset] & 0x3F
        for offset in range(width):
            byte_classes[starts + offset] = classes[code_points]
    return byte_classes
