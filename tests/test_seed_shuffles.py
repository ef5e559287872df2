"""A neighbor search for a subset of films shuffles only those films' vectors."""

from cartreel.operators.neighbors import NeighborIndex
from cartreel.operators.tfidf import Analyzer, TextModel
from tests.shuffles import make_large_catalog, recorded_shuffles


def test_each_seed_batch_shuffles_only_its_own_vectors_once(spark):
    model = TextModel.fit(make_large_catalog(spark), Analyzer())
    index = NeighborIndex.of(model, 5)
    for seeds in ([10, 20, 30], [40]):
        with recorded_shuffles(model.films.sparkSession) as shuffles:
            neighbors_df = index.lists(
                model.films.filter(model.films.catalog_id.isin(seeds))
            )
        assert neighbors_df.filter("neighbors[4].score > 0").count() == len(seeds)
        assert sum(
            shuffle.rows for shuffle in shuffles if "weights" in shuffle.columns
        ) == len(seeds)
