"""Brute-force checks of the text model and similarity search on a duplicate-heavy catalog."""

from datetime import datetime

import pytest

from cartreel.operators import tfidf
from cartreel.operators.champions import approximate_neighbor_lists
from cartreel.operators.neighbors import (
    NeighborIndex,
    explode_neighbors,
    external_neighbor_lists,
)
from cartreel.operators.tfidf import Analyzer, TextModel
from cartreel.operators.tiles import count_entries
from cartreel.plans.catalog_edits import TextIndex
from cartreel.plans.catalog_inputs import Catalog
from cartreel.session import TASK_ENTRIES_KEY
from tests.films import (
    LINKS,
    METADATA,
    STOP_WORDS,
    make_edge_case_descriptions,
    reference_cosine_scores,
    term_counts,
)
from tests.support import assert_same_rows, make_df, tuples

TEXTS = make_edge_case_descriptions()
SCORES = {film: reference_cosine_scores(text, TEXTS) for film, text in TEXTS.items()}


def analyzer(spark):
    return Analyzer(make_df(spark, [(word,) for word in STOP_WORDS], "stop_words"))


def make_films_df(spark, texts):
    rows = [(film, row_no, text) for row_no, (film, text) in enumerate(texts.items())]
    return make_df(spark, rows, "catalog_id bigint, row_no bigint, description string")


def to_ranked_rows(film, scores):
    return [(film, rank, *entry) for rank, entry in enumerate(scores, 1)]


@pytest.fixture(scope="module", params=["spark", "cramped"])
def model(request):
    session = request.getfixturevalue(request.param)
    return TextModel.fit(make_films_df(session, TEXTS), analyzer(session))


@pytest.fixture(scope="module")
def small_catalog(spark):
    tables = make_df(spark, METADATA, "film_metadata"), make_df(
        spark, LINKS, "film_links"
    )
    return Catalog(*tables, Analyzer())


def test_small_catalog_weights_and_neighbors(small_catalog):
    model = small_catalog.text_model()
    assert tuples(model.shape()) == [(5, 1, 7, 3, 12)]
    weights = model.weights().filter("catalog_id = 1").select("term", "weight")
    assert_same_rows(
        weights, [("red", 0.538283), ("fox", 0.538283), ("red fox", 0.648463)], 1e-6
    )
    seed_df = model.films.filter("catalog_id = 2")
    for exclude, expected in (("first", [2, 5, 3, 4]), ("seed", [1, 5, 3, 4])):
        neighbors_df = NeighborIndex.of(model, exclude=exclude).lists(seed_df)
        assert tuples(neighbors_df.select("neighbors.neighbor_id")) == [(expected,)]


def test_stop_word_list_above_inline_limit_gives_same_terms(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "MAX_INLINE_STOP_WORDS", 1)
    texts = {1: "Red and the fox, a red fox", 2: "the", 3: "word " * 5000 + "end"}
    expected = [
        (film, *count) for film in texts for count in term_counts(texts[film]).items()
    ]
    assert_same_rows(
        analyzer(spark).term_counts(make_films_df(spark, texts)).drop("row_no"),
        expected,
    )


def test_neighbors_skip_top_match_and_pad_with_zero_scores(model):
    expected = [
        row
        for film in TEXTS
        for row in to_ranked_rows(film, list(SCORES[film].items())[1:6])
    ]
    assert_same_rows(explode_neighbors(NeighborIndex.of(model, 5).lists()), expected)


def test_neighbor_lists_from_multiple_tiles_are_merged_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set(TASK_ENTRIES_KEY, "200")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    index = NeighborIndex.of(
        TextModel.fit(make_films_df(session, TEXTS), analyzer(session)), 5
    )
    assert count_entries(index.targets, "weights") > 200
    expected = [
        row
        for film in TEXTS
        for row in to_ranked_rows(film, list(SCORES[film].items())[1:6])
    ]
    assert_same_rows(explode_neighbors(index.lists()), expected)


def test_external_films_are_normalized_after_dropping_out_of_vocabulary_terms(model):
    spark = model.films.sparkSession
    external_texts = {
        1: "unique unheard words",
        2: "unheard",
        3: "plot w1",
        4: "Plot, w1!",
        5: "",
    }
    vectors = model.transform(make_films_df(spark, external_texts), analyzer(spark))
    expected = [
        row
        for film, text in external_texts.items()
        for row in to_ranked_rows(
            film, list(reference_cosine_scores(text, TEXTS).items())[:3]
        )
        if row[3] > 0
    ]
    assert_same_rows(
        explode_neighbors(external_neighbor_lists(model, vectors, 3)), expected
    )


def assert_approx_top_k(actual, exact_scores, k):
    """Check approximate neighbors against ``exact_scores`` (film -> other film -> score)."""
    assert len({(film, neighbor) for film, _, neighbor, _ in actual}) == len(actual)
    for film, _, neighbor, score in actual:
        assert score == pytest.approx(exact_scores[film][neighbor])
    exact_top_k = {
        film: sorted(scores.values())[-k:]
        for film, scores in exact_scores.items()
        if scores
    }
    assert sum(row[3] for row in actual) >= 0.95 * sum(map(sum, exact_top_k.values()))
    actual_top_1 = {film: score for film, rank, _, score in actual if rank == 1}
    for film, top_scores in exact_top_k.items():
        assert top_scores[-1] < 0.2 or actual_top_1[film] == pytest.approx(
            top_scores[-1]
        )


def test_approximate_neighbors_with_duplicate_descriptions(model):
    exact_scores = {
        a: {b: s for b, s in SCORES[a].items() if s > 0 and a != b} for a in TEXTS
    }
    assert_approx_top_k(
        tuples(explode_neighbors(approximate_neighbor_lists(model, 3, 6))),
        exact_scores,
        3,
    )


def test_incremental_index_update_matches_full_refit(spark, small_catalog, tmp_path):
    def make_edit(edit_id, film, overview, day, removed=False):
        return edit_id, film, "Title", overview, None, removed, datetime(2025, 1, day)

    first = [
        make_edit(1, "1", "x", 9, True),
        make_edit(2, "99", "blue fox", 9),
        make_edit(3, "50", "unlinked", 9),
    ]
    second = [make_edit(4, "1", "too late", 1), make_edit(5, "3", "blue whale", 9)]
    index = TextIndex(spark, str(tmp_path))
    index.build(small_catalog)
    links = small_catalog.links.filter("item_id != 105")
    for batch_id, edits in (("a", first), ("b", second), ("b", second)):
        model = index.apply(
            batch_id, make_df(spark, edits, "film_edits"), links, Analyzer()
        )
    assert len(index.versions) == 3
    texts = {2: "Red and fox", 3: "blue whale", 4: "", 99: "blue fox"}
    refit_model = TextModel.fit(make_films_df(spark, texts), Analyzer())
    assert_same_rows(
        model.weights().drop("row_no"), refit_model.weights().drop("row_no")
    )
    assert_same_rows(model.vocabulary, refit_model.vocabulary)
