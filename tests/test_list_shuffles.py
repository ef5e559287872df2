"""Tests for shuffle volume downstream of the neighbor search, using a synthetic catalog."""

from cartreel.operators.neighbors import varied_neighbor_rows
from cartreel.operators.tfidf import Analyzer, TextModel
from cartreel.sources.scratch import materialize
from tests.shuffles import NUM_FILMS, make_large_catalog, recorded_shuffles
from tests.support import tuples


def test_full_family_neighbor_lists_are_shuffled_once_without_padding(spark):
    model = TextModel.fit(make_large_catalog(spark), Analyzer())
    k = 5
    num_lanes = 2
    families_df = materialize(
        model.films.selectExpr("catalog_id", "catalog_id div 5 as family_id")
    )
    with recorded_shuffles(model.films.sparkSession) as shuffles:
        neighbors_df = materialize(
            varied_neighbor_rows(
                model, families_df, families_df.select("catalog_id"), k
            )
        )
    assert (
        neighbors_df.filter(
            "score > 0 and catalog_id div 5 != neighbor_id div 5"
        ).count()
        == NUM_FILMS * k
    )
    neighbor_shuffles = (
        shuffle
        for shuffle in shuffles
        if {"catalog_id", "neighbor_id"} <= set(shuffle.columns)
    )
    assert (
        sum(shuffle.rows for shuffle in neighbor_shuffles) == NUM_FILMS * k * num_lanes
    )
