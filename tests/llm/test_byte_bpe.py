"""Tests that chunked BPE encoding matches tiktoken on whole texts and round-trips losslessly."""

from __future__ import annotations

import random
from functools import cache
from hashlib import sha256

import pytest
import tiktoken

from cartreel.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from cartreel.llm.queries import bpe_round_trip
from cartreel.llm.splitting import SPLIT_PATTERN
from cartreel.llm.tables import get_tokenizer_path
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    load_sample_rows,
    encode_utf8,
)
from tests.support import assert_same_rows, get_data_dir, make_df, tuples

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@cache
def library() -> tiktoken.Encoding:
    ranks = read_ranks(get_tokenizer_path(RANKS_FILE))
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_chunk_boundary_texts() -> list[tuple[int, str]]:
    """Generate texts where chunk boundaries split characters, contractions and long runs."""
    rng = random.Random(0)
    parts = [
        " ",
        "  ",
        "\n",
        "'",
        "'ll",
        "'re",
        "s",
        "é",
        "😀",
        " ",
        "7",
        "ab",
        "x" * 40,
        " " * 30,
    ]
    return [
        (100 + i, "".join(rng.choices(parts[: 12 + i % 3], k=150))) for i in range(150)
    ]


@pytest.mark.parametrize(
    ("chunk", "overlap"), [(32 << 10, 256), (37, 24), (11, 30), (50, 0)]
)
def test_token_ids_are_independent_of_chunking(spark, chunk, overlap):
    rows = (
        make_edge_case_rows(long_words=min(50 * chunk, 40_000))
        + make_chunk_boundary_texts()
    )
    encoded = encode_texts(
        documents(spark, rows), get_tokenizer_path(RANKS_FILE), chunk, overlap, True
    )
    assert_same_rows(
        encoded,
        [(i, library().encode_ordinary(t or ""), encode_utf8(t)) for i, t in rows],
    )


def test_decoding_concatenates_raw_bytes(spark):
    ids = library().encode_ordinary("a 𓀀")
    rows = [
        (1, ids),
        (2, ids[:-1]),
        (3, []),
        (4, None),
        (5, [None]),
        (6, [10**6]),
        (None, [-1]),
    ]
    decoded = decode_ids(
        make_df(spark, rows, "doc_id bigint, ids array<int>"),
        get_tokenizer_path(RANKS_FILE),
    )
    expected_valid = [
        (1, "a 𓀀".encode()),
        (2, library().decode_bytes(ids[:-1])),
        (3, b""),
        (4, b""),
    ]
    assert_same_rows(decoded, [*expected_valid, (5, None), (6, None), (None, None)])


def test_empty_input_returns_no_rows(spark):
    assert (
        tuples(encode_texts(documents(spark, []), get_tokenizer_path(RANKS_FILE))) == []
    )


def test_round_trip_digests_match_tiktoken_on_sample_data(spark):
    expected = []
    for doc_id, text in load_sample_rows():
        ids = library().encode_ordinary(text)
        digests = (
            sha256(data).hexdigest()
            for data in (encode_utf8(",".join(map(str, ids))), encode_utf8(text))
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, get_data_dir("sf0.001")), expected)
