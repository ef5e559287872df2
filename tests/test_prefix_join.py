"""Tests for the large-catalog similarity join against dense matrix products, using synthetic text."""

from collections import defaultdict
from functools import reduce
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartreel.kernels import layout
from cartreel.kernels.meetings import Postings, score_posting_groups
from cartreel.kernels.postings import SparseEntries
from cartreel.operators import term_join
from cartreel.operators.neighbors import NeighborIndex, explode_neighbors
from cartreel.operators.tfidf import Analyzer, TextModel
from cartreel.session import TASK_ENTRIES_KEY, clone_session
from cartreel.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, tuples

NUM_FILMS = 500


@pytest.fixture(scope="module")
def model(spark):
    """Fit a TF-IDF model on a corpus with skewed term frequencies, near and exact duplicates, and long texts."""
    rng = np.random.default_rng(0)
    lengths = [900, 700, 1, 1, *rng.integers(2, 40, NUM_FILMS - 4)]
    texts = [
        " ".join(f"w{word}" for word in rng.zipf(1.2, length) % 3000)
        for length in lengths
    ]
    texts[100:160] = [f"{texts[99]} w{i}" for i in range(60)]
    texts[200:230] = [texts[199]] * 30
    rows = [(film_id, NUM_FILMS - film_id, text) for film_id, text in enumerate(texts)]
    session = clone_session(spark, {TASK_ENTRIES_KEY: "3000"})
    films_df = make_df(
        session, rows, "catalog_id bigint, row_no bigint, description string"
    )
    return TextModel.fit(films_df, Analyzer())


@pytest.fixture(scope="module")
def scores(model):
    film_ids, terms, weights = zip(
        *tuples(model.weights().select("catalog_id", "term", "weight"))
    )
    vocabulary, term_indices = np.unique(terms, return_inverse=True)
    matrix = np.zeros((NUM_FILMS, len(vocabulary)))
    matrix[film_ids, term_indices] = weights
    return matrix @ matrix.T


@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.floats(0, 1),
    st.sampled_from([8, 300, 10**6]),
)
def test_pairs_meeting_threshold_get_exact_score_in_some_posting_group(
    seed, num_rows, max_threshold, budget
):
    rng = np.random.default_rng(seed)
    matrix = rng.random((num_rows, 20)) * (
        rng.random((num_rows, 20)) < np.linspace(0.05, 1, 20)
    )
    matrix[: num_rows * (seed % 3) // 2, 3:] = matrix[0, 3:]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    (rows, term_ids), thresholds = np.nonzero(matrix), max_threshold * rng.random(
        num_rows
    )
    all_postings = Postings(term_ids, np.arange(len(rows)))
    max_scores = defaultdict(float)
    query_postings = all_postings.at(rows % 3 > 0)
    vectors = SparseEntries(rows, term_ids, matrix[rows, term_ids])
    with patch.object(layout, "STRIP_BUDGET", budget):
        for batch in score_posting_groups(
            vectors, thresholds, query_postings, all_postings.at(rows % 4 > 0)
        ):
            for row, column, score in zip(*batch):
                max_scores[row, column] = max(max_scores[row, column], score)
    exact = matrix @ matrix.T
    expected_pairs = zip(*np.nonzero((exact >= thresholds[:, None]) & (exact > 0)))
    assert {
        (row, column) for row, column in expected_pairs if row % 3 and column % 4
    } <= set(max_scores)
    assert all(
        score == pytest.approx(exact[pair]) for pair, score in max_scores.items()
    )


@pytest.mark.parametrize("seeds", [None, [0, 2, 120, 210, 400]])
def test_neighbor_lists_match_brute_force(model, scores, monkeypatch, seeds):
    monkeypatch.setattr(term_join, "LONG_VECTOR", 100)
    expected = [
        (film_id, rank, neighbor_id, scores[film_id, neighbor_id].item())
        for film_id in seeds or range(NUM_FILMS)
        for ranking in [np.lexsort((-np.arange(NUM_FILMS), -scores[film_id].round(9)))]
        for rank, neighbor_id in enumerate(ranking[1:11].tolist(), 1)
    ]
    seeds_df = seeds and model.films.filter(col("catalog_id").isin(seeds))
    assert_same_rows(
        explode_neighbors(NeighborIndex.of(model, 10).lists(seeds_df)), expected
    )
