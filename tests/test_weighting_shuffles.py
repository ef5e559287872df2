"""TF-IDF weighting of a large catalog aggregates each film's terms in a single partition."""

from cartreel.operators.tfidf import Analyzer, TextModel
from cartreel.sources.scratch import materialize
from tests.shuffles import make_large_catalog, recorded_shuffles
from tests.support import assert_same_rows


def test_terms_are_shuffled_as_rows_not_partial_aggregation_buffers(spark):
    films = make_large_catalog(spark)
    with recorded_shuffles(films.sparkSession) as shuffles:
        model = TextModel.fit(films, Analyzer())
    assert shuffles and not any("buf" in shuffle.columns for shuffle in shuffles)
    small_catalog_model = TextModel.fit(materialize(films, spark), Analyzer())
    assert_same_rows(model.weights(), small_catalog_model.weights())
