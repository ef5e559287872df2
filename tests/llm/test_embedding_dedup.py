"""Tests for embedding deduplication against an all-pairs comparison of synthetic vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartreel.llm.embedding_dedup import RecallAudit, RecallError, group_embeddings
from cartreel.llm.neighbor_graph import NNDescentSettings
from cartreel.llm.queries import embedding_duplicates
from cartreel.sources.tables import table_path
from tests.llm.corpora import documents, reference_component_ids
from tests.support import make_arrow_table, assert_same_rows, tuples

VECTORS = "vec_id bigint, embedding array<float>, label int"


def brute_force_dedup(rows, threshold=0.98):
    def normalize(vector, label):
        if (
            label is None
            or not vector
            or None in vector
            or not all(map(math.isfinite, vector))
        ):
            return None
        values = np.array(vector, np.float32).astype(float)
        return values / np.linalg.norm(values) if values.any() else None

    blocks = {}
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for index, (_, vector, label) in enumerate(rows):
        if (unit_vector := normalize(vector, label)) is not None:
            blocks.setdefault((label, len(unit_vector)), {})[index] = unit_vector
    for members in blocks.values():
        matrix = np.array(list(members.values()))
        adjacency[np.ix_(list(members), list(members))] = matrix @ matrix.T >= threshold
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    groups = reference_component_ids(adjacency, ids)
    return [
        (i, int(degree), group, i == group)
        for i, degree, group in zip(ids, adjacency.sum(axis=1), groups)
    ]


def make_clustered_vectors(rng, num_clusters, cluster_size, noise, dimensions=16):
    centers = rng.standard_normal((num_clusters, 1, dimensions))
    centers /= np.linalg.norm(centers, axis=2, keepdims=True)
    offsets = (
        rng.standard_normal((num_clusters, cluster_size, dimensions))
        * noise
        / math.sqrt(dimensions)
    )
    return (centers + offsets).reshape(-1, dimensions).tolist()


def test_edge_case_rows_and_groups_larger_than_neighbor_lists(spark, tmp_path):
    rng = np.random.default_rng(0)
    arc = [[math.cos(step * 0.15), math.sin(step * 0.15)] for step in range(12)]
    clustered = [
        *make_clustered_vectors(rng, 1, 150, 0.02),
        *make_clustered_vectors(rng, 1, 120, 0.13),
    ]
    clustered += make_clustered_vectors(rng, 60, 2, 0.14)
    rows = [
        (100 + i, vector, 1)
        for i, vector in enumerate([*clustered, *arc, *[clustered[160]] * 50])
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows += [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, arc[0], None),
        (21, arc[0], None),
        (22, arc[0], 2),
        (23, [3e30, 1e29], 2),
    ]
    rows += [(30, arc[3], 3), (30, arc[3], 3), (30, arc[9], 3)]
    rows += [(None, arc[9], 3), (None, arc[0], 4)]
    pq.write_table(
        make_arrow_table(rows, VECTORS), table_path(str(tmp_path), "embeddings")
    )
    expected = [(*row, 1.0) for row in brute_force_dedup(rows)]
    assert_same_rows(embedding_duplicates(spark, str(tmp_path)), expected)


@pytest.fixture(scope="module")
def scattered():
    vectors = make_clustered_vectors(np.random.default_rng(1), 120, 10, 0.13)
    return [(i, vector, 0) for i, vector in enumerate(vectors)]


def recall(groups, rows):
    expected = {vec_id: degree for vec_id, degree, *_ in brute_force_dedup(rows)}
    actual = {vec_id: degree for vec_id, degree, *_ in tuples(groups.rows)}
    assert all(actual[vec_id] <= expected[vec_id] for vec_id in expected)
    return sum(actual.values()) / sum(expected.values())


def test_audit_detects_low_recall_with_small_cells(spark, scattered):
    settings = NNDescentSettings(trees=2, cell_size=16, max_passes=0)
    vectors = documents(spark, scattered, VECTORS)
    groups = group_embeddings(vectors, settings, RecallAudit(min_recall=0))
    assert groups.recalls["small_groups"] == pytest.approx(
        recall(groups, scattered), abs=0.03
    )
    assert groups.recall < 0.9
    with pytest.raises(RecallError, match="small_groups"):
        group_embeddings(vectors, settings, RecallAudit(attempts=1))


def test_nn_descent_pass_recovers_missed_edges(spark, scattered):
    settings = NNDescentSettings(trees=2, cell_size=16, max_passes=1)
    groups = group_embeddings(
        documents(spark, scattered, VECTORS), settings, RecallAudit(min_recall=0)
    )
    assert recall(groups, scattered) > 0.95


def test_search_continues_until_min_recall_is_met(spark, scattered):
    settings = NNDescentSettings(trees=2, cell_size=16, max_passes=0)
    groups = group_embeddings(
        documents(spark, scattered, VECTORS), settings, RecallAudit(min_recall=0.9)
    )
    assert recall(groups, scattered) > 0.9


def test_large_group_and_sparse_edges_do_not_mask_low_recall(spark):
    rng = np.random.default_rng(2)
    vectors = [
        *make_clustered_vectors(rng, 15, 2, 0.1),
        *make_clustered_vectors(rng, 600, 1, 0),
        *make_clustered_vectors(rng, 1, 300, 0.02),
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(vectors)]
    settings = NNDescentSettings(
        trees=2, cell_size=2, max_passes=0, neighbors=1, max_neighbors=2
    )
    groups = group_embeddings(
        documents(spark, rows, VECTORS), settings, RecallAudit(min_recall=0)
    )
    degrees = dict(tuples(groups.rows.select("vec_id", "n_links")))
    assert groups.recalls["large_groups"] > 0.9 > groups.recalls["probes"] > 0.3
    assert groups.recalls["small_groups"] == pytest.approx(
        sum(map(degrees.get, range(30))) / 30
    )
    assert not any(map(degrees.get, range(30, 630)))


def test_probes_measure_recall_without_edges_and_do_not_merge_groups(spark, tmp_path):
    ring = [
        [math.cos(step * math.pi / 10), math.sin(step * math.pi / 10)]
        for step in range(20)
    ]
    rows = [
        *((i, vector, 0) for i, vector in enumerate(ring)),
        (20, ring[0], 0),
        (21, [1.0], 0),
    ]
    pq.write_table(
        make_arrow_table(rows, VECTORS), table_path(str(tmp_path), "embeddings")
    )
    actual = embedding_duplicates(spark, str(tmp_path))
    assert dict(actual.dtypes)["audited_recall"] == "double"
    assert_same_rows(actual, [(*row, 1.0) for row in brute_force_dedup(rows)])


def test_empty_input_returns_no_groups(spark):
    groups = group_embeddings(documents(spark, [], VECTORS))
    assert (tuples(groups.rows), groups.recall) == ([], None)
