"""Tests that duplicate vectors in a large catalog are detected using only their signatures."""

import pytest

from cartreel.operators.tfidf import (
    Analyzer,
    TextModel,
    to_term_lists,
    limit_duplicate_vectors,
)
from tests.shuffles import NUM_FILMS, make_large_catalog, recorded_shuffles
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vectors(spark):
    return to_term_lists(TextModel.fit(make_large_catalog(spark), Analyzer()).vectors)


@pytest.mark.parametrize("k", [1, 3])
def test_duplicates_are_ranked_without_shuffling_vectors(vectors, k):
    with recorded_shuffles(vectors.sparkSession) as shuffles:
        actual = limit_duplicate_vectors(vectors, k)
    assert shuffles and not any("weights" in shuffle.columns for shuffle in shuffles)
    assert actual.columns == [*vectors.columns, "copy"]
    expected = [(4 - n, n + 1) for n in range(k)] + [
        (film, 1) for film in range(5, NUM_FILMS)
    ]
    assert_same_rows(actual.select("catalog_id", "copy"), expected)
