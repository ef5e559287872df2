"""Streaming jobs, backfilled from full tables in two batches with a restart between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from cartreel.operators.evaluation import split_by_time
from cartreel.operators.training import fit_biases
from cartreel.plans import model_upkeep
from cartreel.queries.common import HOLDOUT_START, is_before_holdout, read_catalog
from cartreel.session import run_concurrently
from cartreel.sources.scratch import new_output_path
from cartreel.sources.tables import read_table, table_path
from cartreel.streaming.purchases import PairRulesJob, WeeklyTopProductsJob
from cartreel.streaming.ratings import DailyErrorsJob, LatestRatingsJob
from cartreel.streaming.requests import HybridRecommendationsJob, SimilarTitlesJob


def _split_purchases_by_arrival(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split purchases into two batches by arrival time."""
    purchases = read_table(spark, data_dir, "purchases")
    in_first_batch = is_before_holdout("received_at")
    return [purchases.filter(in_first_batch), purchases.filter(~in_first_batch)]


def _split_into_two_batches(
    spark: SparkSession, data_dir: str, table: str
) -> list[DataFrame]:
    """Split a table that has no arrival timestamp into two batches by row hash."""
    df = read_table(spark, data_dir, table)
    in_first_batch = xxhash64(*df.columns) < 0
    return [df.filter(in_first_batch), df.filter(~in_first_batch)]


def stream_weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each week."""
    job = WeeklyTopProductsJob(spark, new_output_path(spark, "weekly-top-products"))
    return job.replay(_split_purchases_by_arrival(spark, data_dir))


def stream_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the association rules between pairs of products."""
    job = PairRulesJob(spark, new_output_path(spark, "pair-rules"))
    return job.replay(_split_purchases_by_arrival(spark, data_dir))


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and item."""
    job = LatestRatingsJob(spark, new_output_path(spark, "latest-ratings"))
    return job.replay(_split_into_two_batches(spark, data_dir, "ratings"))


def stream_rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily error metrics for the bias-only model on ratings after the training cutoff."""
    training, _ = split_by_time(read_table(spark, data_dir, "ratings"), HOLDOUT_START)
    output_dir = new_output_path(spark, "daily-errors")
    job = DailyErrorsJob(spark, output_dir, fit_biases(training), HOLDOUT_START)
    return job.replay(_split_into_two_batches(spark, data_dir, "ratings"))


def stream_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of similar titles per request, using the saved text model."""
    output_dir = new_output_path(spark, "similar-titles-stream")
    text_model = read_catalog(spark, data_dir).text_model(f"{output_dir}/text_model")
    return SimilarTitlesJob(spark, output_dir, text_model).replay(
        _split_into_two_batches(spark, data_dir, "title_requests")
    )


def stream_hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a personalized top ten per request, using the saved text and rating models."""
    output_dir = new_output_path(spark, "hybrid-stream")
    text_model, rating_model = run_concurrently(
        spark,
        lambda: read_catalog(spark, data_dir).text_model(f"{output_dir}/text_model"),
        lambda: model_upkeep.train(
            spark, table_path(data_dir, "ratings"), f"{output_dir}/model"
        ),
    )
    job = HybridRecommendationsJob(spark, output_dir, text_model, rating_model)
    return job.replay(_split_into_two_batches(spark, data_dir, "title_requests"))
