"""Tests for text splitting, the piece cache, bucketed shuffles and row keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cartreel.llm import parcels
from cartreel.llm.arrays import RaggedArray, factorize, records, splitmix64
from cartreel.llm.corpus import RowKey, rebatch_by_key
from cartreel.llm.pieces import PieceCache
from cartreel.llm.splitting import (
    SPLIT_PATTERN,
    build_character_classes,
    split_at_boundaries,
    lower_ascii,
    pre_token_starts,
    split_words,
)
from tests.llm.corpora import documents, to_ragged, edge_case_text_strategy
from tests.support import tuples


@pytest.fixture(scope="module")
def classes():
    return build_character_classes(
        lambda pattern, text: "".join(regex.findall(pattern, text))
    )


def group_by_text(pieces, offsets):
    piece_bytes = pieces.to_bytes()
    return [piece_bytes[start:stop] for start, stop in zip(offsets, offsets[1:])]


@settings(max_examples=500)
@given(texts=st.lists(edge_case_text_strategy | st.text(max_size=8), max_size=4))
def test_pre_tokenization_matches_split_pattern(classes, texts):
    batch = to_ragged(texts)
    expected = [
        [piece.encode() for piece in regex.findall(SPLIT_PATTERN, t)] for t in texts
    ]
    assert (
        group_by_text(*split_at_boundaries(batch, pre_token_starts(batch, classes)))
        == expected
    )


@given(st.lists(st.text("aZ[@É \t\n\x0b\x0c\r\x08\x0e\x1c "), max_size=4))
def test_word_splitting_and_lowercasing_are_ascii_only(texts):
    expected = [text.encode().lower().split() for text in texts]
    assert group_by_text(*split_words(lower_ascii(to_ragged(texts)))) == expected


@given(
    st.lists(
        st.lists(st.text("ab\x00", min_size=1, max_size=30), max_size=12), max_size=6
    )
)
def test_piece_cache_matches_encoder_after_overflow(batches):
    cache = PieceCache(
        lambda misses: RaggedArray.from_lists([piece.encode() for piece in misses]), 8
    )
    for pieces in batches + batches:
        assert cache.encode(to_ragged(pieces)).to_lists().to_pylist() == [
            list(piece.encode()) for piece in pieces
        ]


def test_piece_cache_encodes_each_short_piece_once():
    encoded_pieces = []
    cache = PieceCache(
        lambda misses: encoded_pieces.extend(misses)
        or RaggedArray.from_lists([[1]] * len(misses)),
        64,
    )
    cache.encode(to_ragged(["a", "b", "a"]))
    cache.encode(to_ragged(["b", "c", "a"]))
    assert encoded_pieces == ["a", "b", "c"]


@given(st.lists(st.integers(0, 9) | st.integers(-(2**63), 2**63 - 1)))
def test_factorize_matches_numpy(keys):
    keys = np.array(keys, np.int64)
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    assert [part.tolist() for part in factorize(keys)] == [
        first_indices.tolist(),
        inverse.tolist(),
    ]


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    keys = ([1, 2], [2], [], [2, 3, 3], [4])
    batches = (
        pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
        for batch_keys in keys
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1], [2, 2, 2], [3, 3], [4]]


def test_row_keys_are_unique_except_for_duplicate_rows(spark):
    assert RowKey.of(documents(spark, [(1, "a"), (2, "a")])).unique
    docs = documents(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (1, None), (1, "")]
    )
    assert RowKey.of(docs).distinct(docs.select("doc_id", "text")).count() == 5


@pytest.mark.parametrize("fan_out", [2, parcels.FAN_OUT])
def test_reshuffled_and_passthrough_records_reach_target_buckets(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    dtype = np.dtype([("value", "<i8")])

    def route_records(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            buckets = np.where(
                values % 2, values % 5, parcels.passthrough_buckets(values % 3)
            )
            yield parcels.OutgoingRecords(records(dtype, value=values), buckets)

    def negate(incoming):
        values = incoming.records["value"]
        yield parcels.OutgoingRecords(records(dtype, value=-values), values % 3)

    def sum_bucket(incoming):
        values = incoming.records["value"]
        return pa.record_batch({"bucket": [incoming.bucket], "total": [values.sum()]})

    reshuffled = parcels.reshuffle(
        parcels.map_to_buckets(spark.range(30_000), route_records, 5), dtype, negate, 3
    )
    actual = dict(
        tuples(
            parcels.reduce_buckets(
                reshuffled, dtype, sum_bucket, "bucket bigint, total bigint"
            )
        )
    )
    assert actual == {
        b: sum(-v if v % 2 else v for v in range(b, 30_000, 3)) for b in range(3)
    }


def test_shuffle_keeps_texts_aligned_and_scales_partitions_with_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    dtype = np.dtype([("value", "<i8")])

    def route_records(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            texts = to_ragged([f"{value},".encode() for value in values])
            yield parcels.OutgoingRecords(
                records(dtype, value=values), values % 20, texts
            )

    def sum_if_aligned(incoming):
        values = incoming.records["value"]
        is_aligned = incoming.content.tobytes().decode() == "".join(
            f"{value}," for value in values
        )
        return pa.record_batch(
            {"bucket": [incoming.bucket], "total": [values.sum() * is_aligned]}
        )

    bucketed = parcels.map_to_buckets(spark.range(5000), route_records, 20)
    actual = parcels.reduce_buckets(
        bucketed, dtype, sum_if_aligned, "bucket bigint, total bigint"
    )
    assert dict(tuples(actual)) == {b: sum(range(b, 5000, 20)) for b in range(20)}
    assert actual.rdd.getNumPartitions() == 20


def test_shuffle_size_stays_bounded_as_bucket_count_grows():
    words = splitmix64(np.random.default_rng(0).zipf(1.3, (3, 500_000))) >> np.uint64(
        24
    )
    dtype = np.dtype(
        [("context", "<u8"), ("word", "<u8"), ("older", "<u8"), ("count", "<i8")]
    )
    trigrams = records(dtype, context=words[0], word=words[1], older=words[2], count=1)

    def packed_bytes(num_buckets):
        outgoing = parcels.OutgoingRecords(
            trigrams, parcels.assign_buckets(words[0] + words[1] % 4, num_buckets)
        )
        return sum(
            batch.nbytes
            for batch in parcels._buffer_and_pack(
                [outgoing], parcels._spans(num_buckets)[0]
            )
        )

    sizes = [
        packed_bytes(num_buckets) for num_buckets in (60, 6000, 120_000, 12_000_000)
    ]
    assert max(sizes) < 1.5 * min(sizes)
