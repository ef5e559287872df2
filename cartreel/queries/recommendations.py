"""Queries that generate and evaluate recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, col, count_distinct, when

from cartreel.operators import histories, requests, tastes
from cartreel.operators.baskets import filter_basket_lines
from cartreel.operators.catalog import DETAIL_COLUMNS
from cartreel.operators.evaluation import ranking_quality, split_by_time
from cartreel.operators.rating_model import filter_valid_ratings
from cartreel.operators.similarity import explain_pairs
from cartreel.operators.training import fit_biases, fit_rating_model
from cartreel.operators.vector_search import (
    shortlisted_inner_products,
    top_inner_products,
)
from cartreel.plans import comparison, model_upkeep
from cartreel.plans.fallback import answer_every_request
from cartreel.plans.neighbor_build import NeighborBuild
from cartreel.plans.recommenders import run_hybrid_recommendations, run_similar_titles
from cartreel.plans.serving import serve_new_requests
from cartreel.queries.catalog import weighted_rating_chart
from cartreel.queries.common import (
    HOLDOUT_START,
    is_before_holdout,
    catalog_inputs,
    read_catalog,
    read_film_ratings,
)
from cartreel.session import run_concurrently
from cartreel.sources.scratch import materialize, new_output_path
from cartreel.sources.tables import read_table, table_path


def similar_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the text recommender end to end and return the ten most similar titles per request."""
    requests_path = table_path(data_dir, "title_requests")
    output_dir = new_output_path(spark, "similar-titles")
    return run_similar_titles(
        spark, catalog_inputs(data_dir), requests_path, output_dir
    )


def hybrid_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hybrid recommender end to end and return a personalized top ten per request."""
    return run_hybrid_recommendations(
        spark,
        catalog_inputs(data_dir),
        table_path(data_dir, "ratings"),
        table_path(data_dir, "title_requests"),
        new_output_path(spark, "hybrid"),
    )


def serve_stored_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models once, then serve the requests from them in two batches."""
    neighbors_dir, model_dir, output_dir = (
        new_output_path(spark, n) for n in ("neighbors", "model", "answers")
    )
    run_concurrently(
        spark,
        NeighborBuild(spark, catalog_inputs(data_dir), neighbors_dir).run,
        lambda: model_upkeep.train(spark, table_path(data_dir, "ratings"), model_dir),
    )
    title_requests = read_table(spark, data_dir, "title_requests")
    first_batch = title_requests.filter("requested_at < timestamp_ntz '2025-01-16'")
    serve_new_requests(first_batch, neighbors_dir, model_dir, output_dir)
    return serve_new_requests(title_requests, neighbors_dir, model_dir, output_dir)


def hybrid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 25 similar candidate films per request, with their details and rating ``item_id``."""
    search = requests.TitleSearch.of(read_catalog(spark, data_dir).text_model())
    return search.candidates(
        search.seed(read_table(spark, data_dir, "title_requests"))
    ).select(
        "request_id",
        "text_rank",
        "user_id",
        "catalog_id",
        "item_id",
        *DETAIL_COLUMNS,
        "score",
    )


def hybrid_bias_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank hybrid candidates with the bias-only model, for when no factor model is available."""
    candidates, model = run_concurrently(
        spark,
        lambda: hybrid_candidates(spark, data_dir),
        lambda: fit_biases(read_table(spark, data_dir, "ratings")),
    )
    return requests.rerank(candidates, model).drop("text_rank")


def varied_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend similar titles, excluding sequels or remakes of the seed film or of each other."""
    model = read_catalog(spark, data_dir).text_model()
    return requests.recommend_diverse(
        read_table(spark, data_dir, "title_requests"), model
    )


def fallback_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every request, falling back from hybrid to user preferences to the top-rated chart."""
    text_model, rating_model, chart = run_concurrently(
        spark,
        read_catalog(spark, data_dir).text_model,
        lambda: fit_rating_model(read_table(spark, data_dir, "ratings")),
        lambda: weighted_rating_chart(spark, data_dir),
    )
    title_requests = read_table(spark, data_dir, "title_requests")
    ratings = read_film_ratings(spark, data_dir, text_model.films)
    return answer_every_request(
        title_requests, text_model, rating_model, ratings, chart
    )


def explain_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three shared terms that contribute most to each text recommendation."""
    model = read_catalog(spark, data_dir).text_model()
    search = requests.TitleSearch.of(model, requests.NUM_RECOMMENDATIONS)
    seeded_requests = search.seed(read_table(spark, data_dir, "title_requests"))
    return explain_pairs(model, search.pools(seeded_requests))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each film is requested and recommended."""
    model = read_catalog(spark, data_dir).text_model()
    return requests.compute_exposure(
        read_table(spark, data_dir, "title_requests"), model
    )


def history_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unrated films whose descriptions are similar to those each user liked."""
    model = read_catalog(spark, data_dir).text_model()
    history = histories.histories(read_film_ratings(spark, data_dir, model.films))
    return histories.recommend_from_history(materialize(history), model)


def history_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG of history-based recommendations on holdout likes."""
    model = read_catalog(spark, data_dir).text_model()
    ratings = read_film_ratings(spark, data_dir, model.films)
    train_history, test_history = map(
        histories.histories, split_by_time(ratings, HOLDOUT_START)
    )
    train_history = materialize(train_history)
    recommendations = histories.recommend_from_history(train_history, model)
    return ranking_quality(
        recommendations, histories.newly_liked(train_history, test_history)
    )


def unrated_film_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a rating for each film with no ratings from films with similar descriptions."""
    model = read_catalog(spark, data_dir).text_model()
    mean = (
        filter_valid_ratings(read_table(spark, data_dir, "ratings"))
        .agg(avg("rating"))
        .first()[0]
    )
    ratings = read_film_ratings(spark, data_dir, model.films)
    return histories.estimate_unrated_films(ratings, model, fallback=mean)


def _top_films(spark: SparkSession, data_dir: str, search: tastes.Search) -> DataFrame:
    def read_films_and_ratings() -> tuple[DataFrame, DataFrame]:
        linked_films = read_catalog(spark, data_dir).films()
        films = materialize(linked_films.select("catalog_id", "item_id", "title"))
        return films, read_film_ratings(spark, data_dir, films)

    model, (films, ratings) = run_concurrently(
        spark,
        lambda: fit_rating_model(read_table(spark, data_dir, "ratings")),
        read_films_and_ratings,
    )
    return tastes.top_unrated_films(model, films, ratings, search=search)


def user_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten unrated films with the highest predicted rating."""
    return _top_films(spark, data_dir, top_inner_products)


def approx_user_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``user_top_films`` by scoring only a shortlist of candidate films."""
    return _top_films(spark, data_dir, shortlisted_inner_products).drop("est")


def factor_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of each rated item in latent factor space."""
    return tastes.factor_neighbors(
        fit_rating_model(read_table(spark, data_dir, "ratings"))
    )


def member_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per member and flag those bought in the holdout period."""
    lines = filter_basket_lines(read_table(spark, data_dir, "purchases"))
    is_train = is_before_holdout("purchase_date")
    key_cols = ["member_id", "item"]
    interactions = materialize(
        lines.groupBy(*key_cols).agg(
            count_distinct(when(is_train, col("purchase_date"))).alias("baskets"),
            bool_or(~is_train).alias("bought_later"),
        )
    )
    recommendations = tastes.recommend_products(interactions.filter("baskets > 0"))
    labeled = recommendations.join(
        interactions.filter("baskets = 0"), key_cols, "left"
    ).fillna({"bought_later": False})
    return labeled.select(*recommendations.columns, "bought_later")


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four recommenders' accuracy, coverage and personalization on holdout ratings."""
    return comparison.compare_recommenders(
        read_catalog(spark, data_dir),
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "title_requests"),
        HOLDOUT_START,
    )
