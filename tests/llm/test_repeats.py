"""Test repeated passage detection against a brute-force comparison of all windows."""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartreel.llm.anchors import find_anchor_runs
from cartreel.llm.queries import repeated_passages
from cartreel.llm.repeats import find_repeats, remove_repeats
from cartreel.llm.run_index import RunLengthIndex
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    make_random_text,
    to_ragged,
    load_sample_rows,
    encode_utf8,
)
from tests.support import assert_same_rows, get_data_dir, tuples

short_bytes_strategy = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=30).map(bytes)
corpus_strategy = st.lists(
    st.tuples(st.integers(0, 2), short_bytes_strategy), min_size=1, max_size=6
)


def brute_force_repeats(rows, length):
    def iter_windows(content):
        return (content[pos : pos + length] for pos in range(len(content) - length + 1))

    ranked_rows = [
        (math.inf if doc_id is None else doc_id, doc_id, encode_utf8(t))
        for doc_id, t in rows
    ]
    min_rank_by_window = {}
    for rank, _, content in sorted(ranked_rows, key=lambda row: row[0], reverse=True):
        min_rank_by_window.update(dict.fromkeys(iter_windows(content), rank))
    results = []
    for rank, doc_id, content in ranked_rows:
        duplicate_mask = bytearray(len(content))
        for pos, window in enumerate(iter_windows(content)):
            if min_rank_by_window[window] < rank:
                duplicate_mask[pos : pos + length] = b"x" * length
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append((doc_id, len(content), spans, deduped))
    return results


@settings(max_examples=300)
@given(corpus_strategy, corpus_strategy)
def test_matching_statistics_return_longest_match_per_collection(strings, patterns):
    def to_columns(pairs):
        return to_ragged([content for _, content in pairs]), np.array(
            [collection_id for collection_id, _ in pairs]
        )

    def longest_match_length(collection_id, suffix):
        candidates = [
            content for collection, content in strings if collection == collection_id
        ]
        lengths = range(len(suffix) + 1)
        return max(
            (
                n
                for n in lengths
                if any(suffix[:n] in content for content in candidates)
            ),
            default=0,
        )

    actual = RunLengthIndex(*to_columns(strings)).matching_statistics(
        *to_columns(patterns)
    )
    expected = [
        [longest_match_length(collection_id, p[pos:]) for pos in range(len(p))]
        for collection_id, p in patterns
    ]
    assert actual.to_lists().to_pylist() == expected


def test_duplicates_do_not_increase_index_run_count():
    single_index, duplicated_index = (
        RunLengthIndex(to_ragged([make_random_text(0, 50)] * n), np.zeros(n, int))
        for n in (1, 100)
    )
    assert duplicated_index.runs == single_index.runs


@pytest.mark.parametrize("length", [2, 9, 50])
def test_runs_cover_each_window_once_and_anchors_depend_only_on_content(length):
    texts = [
        "",
        make_random_text(0, 7000),
        "ab" * 200,
        "",
        "x",
        make_random_text(0, 300)[5:],
        "q" * length,
    ]
    batch = to_ragged(texts)
    anchor_by_window = {}
    covered_positions = []
    for anchor, start, num_windows in zip(*find_anchor_runs(batch, length)):
        for pos in range(start, start + num_windows):
            assert (
                anchor_by_window.setdefault(
                    batch.values[pos : pos + length].tobytes(), anchor
                )
                == anchor
            )
            covered_positions.append(pos)
    bounds = zip(batch.offsets, batch.offsets[1:])
    assert covered_positions == [
        pos for start, stop in bounds for pos in range(start, stop - length + 1)
    ]


@pytest.mark.parametrize("bucket_bytes", [12 << 20, 30_000])
def test_repeats_match_brute_force_on_edge_cases_and_frequent_passage(
    spark, bucket_bytes
):
    shared_passage = make_random_text(7, 30)
    single_doc_passage = make_random_text(8, 30)
    rows = [
        *make_edge_case_rows(long_words=10_000),
        *(
            (
                100 + i,
                make_random_text(100 + i, 8)
                + shared_passage
                + make_random_text(200 + i, 8),
            )
            for i in range(60)
        ),
        (300, single_doc_passage + single_doc_passage),
        (301, "z" * 49 + "-" + "z" * 50 + "-" + "z" * 3000),
        (302, "abc" * 500),
        (303, "bca" * 700),
    ]
    repeats_df = find_repeats(documents(spark, rows), bucket_bytes=bucket_bytes)
    assert_same_rows(repeats_df, brute_force_repeats(rows, 50))


@pytest.mark.parametrize("bucket_bytes", [12 << 20, 200_000])
def test_repeats_match_brute_force_on_random_two_letter_texts(spark, bucket_bytes):
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for i in range(300, 0, -1)
    ]
    repeats_df = find_repeats(
        documents(spark, rows), min_bytes=13, bucket_bytes=bucket_bytes
    )
    assert_same_rows(repeats_df, brute_force_repeats(rows, 13))


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    passage = make_random_text(5, 20)
    # In UTF-8, é and è share their first byte, and é and © share their last byte.
    rows = [
        (1, f"é{passage}é"),
        (2, f"a©{passage}èb"),
        (3, f" {passage}\n"),
        (4, None),
        (5, " "),
    ]
    deduped_df = remove_repeats(documents(spark, rows))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    expected = [rows[0], (2, "ab"), (4, None), (5, " ")]
    assert_same_rows(
        deduped_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected],
    )


def test_handles_empty_input(spark):
    assert tuples(find_repeats(documents(spark, []))) == []


def test_digests_match_brute_force_on_sample_dataset(spark):
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in brute_force_repeats(load_sample_rows(), 50)
    ]
    assert_same_rows(repeated_passages(spark, get_data_dir("sf0.001")), expected)
