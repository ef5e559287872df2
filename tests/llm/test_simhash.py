"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cartreel.llm.queries import simhash_duplicates
from cartreel.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    simhash_groups,
)
from cartreel.llm.slice_hashes import xxh64_slices
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    reference_component_ids,
    encode_utf8,
)
from tests.support import assert_same_rows, get_data_dir, make_df, tuples


def fingerprint(text):
    words = encode_utf8(text).lower().split()
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def brute_force_simhash_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    return list(
        zip(ids, fingerprints, reference_component_ids(within(fingerprints, 2), ids))
    )


def test_slice_hashes_match_xxhash_for_all_lengths():
    content = np.random.default_rng(0).integers(0, 256, 80, np.uint8)
    starts, stops = np.triu_indices(81)
    expected = [
        xxh64_intdigest(content[a:b].tobytes(), 42) for a, b in zip(starts, stops)
    ]
    assert xxh64_slices(content, starts, stops - starts, 42).tolist() == expected


@pytest.mark.parametrize("radius", [2, 4])
def test_pivot_edges_preserve_connected_components(spark, radius):
    rng = np.random.default_rng(radius)
    fingerprints = [0, 2**64 - 1, *rng.integers(0, 2**64, 30, np.uint64).tolist()]
    for _ in range(700):
        flipped_bits = rng.choice(64, rng.integers(1, radius + 3), replace=False)
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << int(bit) for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for edge in tuples(
        build_similarity_edges(make_df(spark, zip(nodes), "node bigint"), radius)
    ):
        adjacency[tuple(map(nodes.index, edge))] = True
    expected = reference_component_ids(within(fingerprints, radius), nodes)
    assert reference_component_ids(adjacency | adjacency.T, nodes) == expected


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(any_spark):
    base_text = make_random_text(6, 400)
    rows = make_edge_case_rows(3000) + [
        (100 + i, f"{base_text} {make_random_text(i, i % 7)}".upper())
        for i in range(40)
    ]
    rows.append((None, "a group without any id"))
    groups = tuples(simhash_groups(documents(any_spark, rows)))
    expected = brute_force_simhash_groups(rows)
    assert_same_rows(
        [(i, signed_hash % 2**64, group) for i, signed_hash, group in groups], expected
    )
    assert len({simhash for _, simhash, group in expected if group == 100}) > 3


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = make_random_text(1, 80)
    text_b = make_random_text(2, 80)
    rows = [
        (3, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (None, text_b),
        (None, "alone"),
        (7, None),
        (8, " "),
    ]
    expected = [(2, text_a), (2, text_b), (None, "alone"), (7, None)]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        deduped_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected],
    )


def test_handles_empty_input(spark):
    assert tuples(simhash_groups(documents(spark, []))) == []


def test_groups_match_brute_force_on_sample_dataset(spark):
    expected = [
        (i, f"{simhash:016x}", group)
        for i, simhash, group in brute_force_simhash_groups(load_sample_rows())
    ]
    assert_same_rows(simhash_duplicates(spark, get_data_dir("sf0.001")), expected)


def test_splitting_oversized_cell_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr("cartreel.llm.simhash.CELL_SIZE", 64)
    fingerprints = np.unique(np.random.default_rng(0).integers(0, 1 << 18, 900))
    nodes_df = documents(
        spark, [(node,) for node in fingerprints.tolist()], "old bigint"
    )
    edges_df = build_similarity_edges(nodes_df.selectExpr("old as node"), radius=2)
    assert "ways" in edges_df._jdf.queryExecution().analyzed().toString()
    adjacency = np.zeros((len(fingerprints),) * 2, bool)
    endpoints = np.searchsorted(fingerprints, tuples(edges_df)).T
    adjacency[*endpoints] = adjacency[*endpoints[::-1]] = True
    expected_adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    assert reference_component_ids(adjacency, fingerprints) == reference_component_ids(
        expected_adjacency, fingerprints
    )
