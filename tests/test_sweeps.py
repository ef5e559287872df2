"""Blockwise neighbor search checked against dense matrix products. All data is synthetic."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartreel.kernels import layout
from cartreel.kernels.sweeps import TargetBlock, QueryShard, from_bytes, to_bytes
from cartreel.operators import neighbors
from cartreel.operators.tfidf import Analyzer, TextModel
from cartreel.operators.tiles import count_entries
from tests.shuffles import NUM_FILMS, make_large_catalog, recorded_shuffles


def packed(cls, matrix, films, families=None):
    """Build a shard or block from selected matrix rows. Catalog order is reverse row order."""
    rows, terms = np.nonzero(matrix[films])
    list_cols = {
        "terms": terms * 7919 % 101 - 50,
        "weights": matrix[films][rows, terms],
        "doc_freqs": np.count_nonzero(matrix, axis=0)[terms],
    }
    columns = {"catalog_id": films, "row_no": -films, "signature": films.astype(str)}
    columns |= {} if families is None else {"family_id": families[films]}
    columns |= {
        n: layout.to_list_array(rows, pa.array(values), len(films))
        for n, values in list_cols.items()
    }
    return from_bytes(cls, to_bytes(cls.of(pa.table(columns))))


@given(
    st.integers(0, 10**6),
    st.integers(3, 90),
    st.booleans(),
    st.sampled_from([8, 9000, 10**6]),
)
def test_sweep_top_k_matches_brute_force(seed, num_films, by_family, budget):
    rng = np.random.default_rng(seed)
    films = np.arange(num_films)
    k = 1 + seed % 7
    densities = np.linspace(0.02, rng.random(), 30)
    matrix = (
        rng.integers(1, 4, (num_films, 30))
        / densities
        * (rng.random((num_films, 30)) < densities)
    )
    matrix[films, rng.integers(30, size=num_films)] = 1
    matrix[: num_films * (seed % 3) // 3] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    families = rng.zipf(1.3, num_films) if by_family else None
    with patch.object(layout, "STRIP_BUDGET", budget):
        blocks = (
            packed(TargetBlock, matrix, films[offset::3], families)
            for offset in range(3)
        )
        (actual,) = neighbors._sweep_top_k(
            packed(QueryShard, matrix, films, families), blocks, k
        )
    for film, (scores, row) in enumerate(
        zip(matrix @ matrix.T, actual.to_pylist(), strict=True)
    ):
        ranking = np.lexsort((-films, -scores.round(9)))[: np.count_nonzero(scores)]
        if by_family:
            ranking = ranking[families[ranking] != families[film]]
            ranking = ranking[
                np.sort(np.unique(families[ranking], return_index=True)[1])
            ]
        assert row["neighbor_id"] == ranking[:k].tolist()
        assert row["score"] == pytest.approx(scores[ranking[:k]].tolist(), abs=1e-12)


def test_top_k_lists_are_merged_per_query_across_batches():
    columns = {"signature": list("aabbc"), "neighbor_id": [[1, 2], [3], [], [4], []]}
    columns |= {
        "row_no": [[9, 8], [7], [], [6], []],
        "score": [[0.9, 0.5], [0.5], [], [0.1], []],
    }
    merged = pa.Table.from_batches(
        neighbors._merge_top_k_lists(pa.table(columns).to_batches(1), 2)
    )
    assert merged["signature"].to_pylist() == ["a", "b", "c"]
    assert merged["neighbor_id"].to_pylist() == [[1, 3], [4], []]


def test_search_does_not_shuffle_vectors_once_per_term(spark):
    model = TextModel.fit(make_large_catalog(spark), Analyzer())
    index = neighbors.NeighborIndex.of(model, 5)
    with recorded_shuffles(model.films.sparkSession) as shuffles:
        assert index.lists().filter("size(neighbors) = 5").count() == NUM_FILMS
    assert sum(shuffle.size for shuffle in shuffles) < 48 * count_entries(
        index.targets, "weights"
    )
