"""Round-trip tests checking that stored token ids match the tokenizer output exactly."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartreel.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from cartreel.llm.queries import stored_token_ids
from cartreel.llm.tables import get_tokenizer_path
from cartreel.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import documents, make_edge_case_rows, load_sample_rows
from tests.support import assert_same_rows, get_data_dir, tuples


def build_plane_file(layout: PlaneLayout, *batches: list[int]) -> pa.Buffer:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for batch in batches:
        writer.write(np.array(batch, np.int64))
    writer.finish()
    return stream.getvalue()


@given(st.data(), st.integers(1, 20), st.sampled_from([2, 4]), st.sampled_from([1, 8]))
def test_plane_reader_reads_arbitrary_ranges(data, block_ids, id_bytes, plane_bits):
    batches = data.draw(
        st.lists(st.lists(st.integers(0, 256**id_bytes - 1)), max_size=4)
    )
    ids = sum(batches, [])
    buffer = build_plane_file(PlaneLayout(block_ids, id_bytes, plane_bits), *batches)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert (
        PlaneReader(pa.BufferReader(buffer)).read(start, stop).tolist()
        == ids[start:stop]
    )


def test_unused_bit_planes_take_no_space():
    ids = np.random.default_rng(0).integers(0, 1024, 80_000).tolist()
    assert len(build_plane_file(PlaneLayout(1 << 16, 4, 1), ids)) < 80_000 * 10.2 / 8


def test_plane_reader_rejects_truncated_file():
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(
            pa.BufferReader(build_plane_file(PlaneLayout(4, 2, 8), [1, 2, 3])[:-1])
        )


@pytest.mark.parametrize(
    ("name", "by_word", "plane_bits"),
    [("word_bpe_49k", True, 8), ("byte_bpe_50k", False, 1)],
)
def test_edge_case_rows_are_stored_contiguously_in_id_order(
    spark, tmp_path, name, by_word, plane_bits
):
    tokenizer_path = get_tokenizer_path(f"{name}.json")
    output_dir = str(tmp_path / "my tokens")
    rows = make_edge_case_rows()
    write_token_files(
        documents(spark, rows), output_dir, tokenizer_path, 1, by_word, 1000, plane_bits
    )
    actual = tuples(read_token_files(spark, output_dir).toArrow().sort_by("start"))

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1])
        for i, t in rows
    ]
    assert_same_rows([(doc_id, ids) for doc_id, _, _, ids in actual], expected)
    doc_ids, starts, counts, ids = zip(*actual)
    assert list(doc_ids) == sorted(i for i, _ in rows if i is not None) + [None, None]
    assert list(counts) == list(map(len, ids))
    assert list(starts) == np.cumsum([0, *counts[:-1]]).tolist()


def test_per_word_encoding_matches_full_text_encoding_for_unicode(spark, tmp_path):
    # Characters that compose, decompose, change length when lowercased or count as whitespace.
    rng = random.Random(0)
    alphabet = "  ae'sİΣ.1\u0301\u0323\u0344\u0958\u1100\u1161\u2000\xa0😀"
    rows = [(doc_id, "".join(rng.choices(alphabet, k=30))) for doc_id in range(2000)]
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows), output_dir, tokenizer_path, 1, by_word=True
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (i, tokenizer.encode(text, add_special_tokens=False).ids + [1])
        for i, text in rows
    ]
    assert_same_rows(
        read_token_files(spark, output_dir).select("doc_id", "ids"), expected
    )


def test_empty_table_round_trips(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, []), output_dir, get_tokenizer_path("word_bpe_49k.json"), 1
    )
    assert tuples(read_token_files(spark, output_dir)) == []


def test_stored_token_checksums_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    start = 0
    for doc_id, text in sorted(load_sample_rows()):
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(stored_token_ids(spark, get_data_dir("sf0.001")), expected)
