"""Tests for catalog cleaning, film links, title matching and catalog edits."""

import random
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from cartreel.operators import catalog
from cartreel.operators.rating_model import filter_valid_ratings
from cartreel.operators.titles import resolve_titles, suggest_titles, build_title_index
from cartreel.plans.catalog_edits import CatalogStore
from cartreel.plans.ingest import write_clean_catalog
from cartreel.sources.scratch import materialize
from tests.films import LINKS, METADATA
from tests.support import assert_same_rows, make_df, tuples


@pytest.fixture
def metadata(spark):
    return make_df(spark, METADATA, "film_metadata")


@pytest.fixture
def links(spark):
    return make_df(spark, LINKS, "film_links")


def test_deduplication_keeps_first_row_per_film_even_with_nulls(
    spark, metadata, tmp_path
):
    films = write_clean_catalog(metadata, str(tmp_path))
    expected = [
        (1, ["Drama"], 1902, "The red fox", 1),
        (2, ["Kid's"], 1995, "Red and fox", 1),
        (3, [], None, "red", 1),
        (4, [], None, None, 2),
        (5, [], 2010, "Red café.", 1),
    ]
    assert_same_rows(
        films.select("catalog_id", "genres", "year", "overview", "copies"), expected
    )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine").select("catalog_id")
    assert_same_rows(quarantined, [("1997-08-20",), (None,)])


def test_multiple_links_fan_out_id_map_but_not_catalog(metadata, links):
    films = catalog.linked_films(metadata, links)
    descriptions = ["The red fox", "Red and fox", "redwine", "", "Red café.A fox"]
    expected = [(film, 100 + film, text) for film, text in enumerate(descriptions, 1)]
    assert_same_rows(films.select("catalog_id", "item_id", "description"), expected)
    expected_id_map = [(100 + film, film, True) for film in range(1, 6)] + [
        (108, 1, False)
    ]
    assert_same_rows(catalog.id_map(links, films).drop("title"), expected_id_map)


def test_titles_match_exactly_and_resolve_to_first_film(spark, metadata, links):
    titles = ["Twin", "Twin", "twin", "One ", None, "One"]
    requests = make_df(
        spark, [(i, 9, title) for i, title in enumerate(titles)] * 2, "title_requests"
    )
    resolved = resolve_titles(
        requests, build_title_index(catalog.linked_films(metadata, links))
    )
    expected = [
        (0, 2, 3),
        (1, 2, 3),
        (2, 0, None),
        (3, 0, None),
        (4, 0, None),
        (5, 1, 1),
    ]
    assert_same_rows(resolved.select("request_id", "matches", "catalog_id"), expected)


def test_suggests_closest_title_for_fuzzy_matches(spark, metadata, links):
    queries = [
        "One",
        " t WIN\xa0",
        "Fiv",
        "Twoo",
        "Fvie",
        "Tin",
        "Nothing",
        "",
        "x",
        None,
    ]
    requests = make_df(
        spark, [(i, 9, title) for i, title in enumerate(queries)], "title_requests"
    )
    actual = suggest_titles(
        requests, materialize(catalog.linked_films(metadata, links))
    )
    expected = [(1, 3, 0), (2, 5, 1), (3, 2, 1), (4, 5, 1), (5, 3, 1)]
    assert_same_rows(actual.select("request_id", "catalog_id", "edits"), expected)


def edit_distance(a: str, b: str) -> int:
    """Return the minimum number of insertions, deletions, substitutions and adjacent transpositions."""
    distances = {}
    for i, j in product(range(len(a) + 1), range(len(b) + 1)):
        costs = [max(i, j)]
        if i and j:
            substitution_cost = distances[i - 1, j - 1] + (a[i - 1] != b[j - 1])
            costs += [
                substitution_cost,
                distances[i - 1, j] + 1,
                distances[i, j - 1] + 1,
            ]
        if min(i, j) > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
            costs.append(distances[i - 2, j - 2] + 1)
        distances[i, j] = min(costs)
    return distances[len(a), len(b)]


def test_suggestions_match_reference_edit_distance(spark):
    words = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("abé", repeat=size)
    ]
    titles, queries = ["Taxi", "Star", *random.Random(0).sample(words, 25), "a"], [
        "Stax",
        "Tart",
    ]
    queries += [word.upper() for word in words]
    expected = []
    for request_id, text in enumerate(queries):
        distance, film = min(
            (edit_distance(text.lower(), t.lower()), i) for i, t in enumerate(titles)
        )
        if distance <= 1:
            expected.append((request_id, film, distance))
    assert expected[0] == (0, 1, 1) and expected[1][0] > 1
    rows = [(film, film, title) for film, title in enumerate(titles)]
    films = materialize(
        make_df(spark, rows, "catalog_id bigint, row_no bigint, title string")
    )
    requests = make_df(
        spark, [(i, None, text) for i, text in enumerate(queries)], "title_requests"
    )
    actual = suggest_titles(requests, films)
    assert_same_rows(actual.select("request_id", "catalog_id", "edits"), expected)


def test_link_audit_reports_each_failure_reason(spark, metadata, links):
    valid_rows = [
        (1, 101, 4.0),
        (1, 101, 2.0),
        (2, 106, 3.0),
        (2, 107, 3.0),
        (2, 999, 3.0),
    ]
    ratings = make_df(
        spark, [*valid_rows, (None, 102, 3.0), (1, 103, float("nan"))], "ratings"
    )
    expected = [
        (101, 1, "ok", 2, 1),
        (106, None, "bad_link", 1, 1),
        (107, 99, "no_film", 1, 1),
        (999, None, "no_link", 1, 1),
    ]
    assert_same_rows(
        catalog.audit_links(filter_valid_ratings(ratings), links, metadata), expected
    )


@pytest.mark.parametrize("cut", [2, 5])
def test_latest_edit_wins_regardless_of_batch_boundaries(
    spark, metadata, tmp_path, cut
):
    def make_edit(edit_id, catalog_id, title, day, removed=False):
        return edit_id, catalog_id, title, None, None, removed, datetime(2025, 1, day)

    edits = [
        make_edit(1, "1", "gone", 9, removed=True),
        make_edit(2, "2.0", "newest", 9),
        make_edit(3, " 3", "gone for now", 1, removed=True),
        make_edit(4, "77", "inserted", 5),
        make_edit(5, "junk", "ignored", 5),
        make_edit(6, "1", "too late to revive", 2),
        make_edit(7, "2", "too late to overwrite", 2),
        make_edit(8, "3", None, 2),
        make_edit(9, "77", "same time, later edit", 5),
    ]
    CatalogStore(spark, str(tmp_path)).start_from(metadata)
    for batch_id, batch in (
        ("a", edits[:cut]),
        ("b", edits[cut:]),
        ("again", edits[:cut] * 2),
    ):
        CatalogStore(spark, str(tmp_path)).apply(
            batch_id, make_df(spark, batch, "film_edits")
        )
    films = (
        CatalogStore(spark, str(tmp_path))
        .films()
        .select("catalog_id", "title", "edit_id")
    )
    edited_rows = [(2, "newest", 2), (3, None, 8), (77, "same time, later edit", 9)]
    assert_same_rows(films, [*edited_rows, (4, "Twin", None), (5, "Five", None)])


def test_valid_links_keeps_duplicates_and_drops_non_integer_ids(spark):
    valid_ids = ["7", "7.0", " 007 ", "+7", "-3", str(2**63 - 1)]
    invalid_ids = [None, "", "7.5", "7e0", "n/a", "1997-08-20", "٧", str(2**63)]
    links = make_df(spark, list(enumerate(valid_ids + invalid_ids)), "film_links")
    assert_same_rows(
        catalog.valid_links(links), list(enumerate([7, 7, 7, 7, -3, 2**63 - 1]))
    )
