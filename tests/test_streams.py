"""Streaming job tests: late data, duplicates, and crashes between write and checkpoint."""

import math
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cartreel.operators.itemsets import Thresholds
from cartreel.operators.requests import recommend_hybrid
from cartreel.operators.tfidf import Analyzer
from cartreel.operators.training import fit_biases
from cartreel.plans.catalog_inputs import Catalog
from cartreel.streaming.batches import read_stream
from cartreel.streaming.purchases import PairRulesJob, WeeklyTopProductsJob
from cartreel.streaming.ratings import DailyErrorsJob, LatestRatingsJob
from cartreel.streaming.requests import HybridRecommendationsJob, SimilarTitlesJob
from tests.films import LINKS, METADATA
from tests.support import assert_same_rows, make_df

EARLY = datetime(2024, 10, 1)
LATE = datetime(2024, 12, 31, 23, 59)


def replay_after_crash(spark, make_job, first_batch, second_batch):
    """Crash after the second batch is written but before its checkpoint, then replay it."""
    job = make_job()
    job.replay([make_df(spark, first_batch, job.table)])
    job = make_job()
    original_process = job.process

    def process_and_crash(batch, label):
        original_process(batch, label)
        raise RuntimeError("lost before the checkpoint")

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
        job.replay([make_df(spark, second_batch, job.table)])
    return make_job().replay([make_df(spark, [], job.table)])


def test_late_data_updates_top_products_of_past_week(spark, tmp_path):
    first = [(1, "2024-01-01", item) for item in "aaabbc"] + [(None, "2024-12-30", "z")]
    second = [(1, "01-07-2024", "c")] * 2 + [(1, "junk", "b"), (1, "2024-01-02", None)]
    make_job = partial(WeeklyTopProductsJob, spark, str(tmp_path), k=2)
    actual = replay_after_crash(spark, make_job, first, second)
    week = date(2024, 1, 1)
    assert_same_rows(
        actual, [(week, 1, "a", 3), (week, 2, "c", 3), (date(2024, 12, 30), 1, "z", 1)]
    )


def test_basket_split_across_batches_is_counted_once(spark, tmp_path):
    first = [
        (1, "2024-03-04", "jam"),
        (2, "2024-03-04", "jam"),
        (2, "2024-03-04", "tea"),
    ]
    second = [
        *first,
        (1, "03-04-2024", "tea"),
        (3, "2024-05-04", "tea"),
        (4, "2024-05-04", "salt"),
    ]
    thresholds = Thresholds(min_count=2, min_lift=1.2)
    make_job = partial(PairRulesJob, spark, str(tmp_path), thresholds)
    actual = replay_after_crash(spark, make_job, first, second)
    expected = [
        ("jam", "tea", 2, 0.5, 1.0, 4 / 3),
        ("tea", "jam", 2, 0.5, 2 / 3, 4 / 3),
    ]
    assert_same_rows(actual, expected)


def test_batch_writes_only_changed_pair_counts(spark, tmp_path):
    first = [(1, "2024-03-04", item) for item in "abcdef"] + [(2, "2024-03-04", "a")]
    job = PairRulesJob(spark, str(tmp_path))
    job.replay(
        make_df(spark, rows, "purchases") for rows in (first, [(2, "2024-03-04", "b")])
    )
    written_df = spark.read.parquet(job.counts.versions.latest())
    assert_same_rows(written_df, [("a", "b", 1), ("b", "a", 1), ("b", "b", 1)])


def test_older_rating_does_not_overwrite_newer_rating(spark, tmp_path):
    first = [
        (1, 1, 2.0, LATE),
        (1, 2, 5.0, None),
        (1, 3, 3.0, EARLY),
        (None, 1, 3.0, LATE),
    ]
    second = [
        (1, 1, 5.0, EARLY),
        (1, 2, 1.0, EARLY),
        (1, 3, 4.0, EARLY),
        (1, 3, math.nan, LATE),
    ]
    actual = replay_after_crash(
        spark, lambda: LatestRatingsJob(spark, str(tmp_path)), first, second
    )
    assert_same_rows(
        actual, [(1, 1, 2.0, LATE), (1, 2, 1.0, EARLY), (1, 3, 4.0, EARLY)]
    )


def test_late_ratings_are_aggregated_by_event_date(spark, tmp_path):
    model = fit_biases(make_df(spark, [(1, 1, 3.0)], "ratings"))
    first = [(1, 1, 4.0, EARLY), (1, 1, 3.0, LATE), (1, 1, 1.0, datetime(2024, 9, 30))]
    second = [(2, 1, 0.0, EARLY), (1, 1, 1.0, None)]

    def make_job():
        return DailyErrorsJob(spark, str(tmp_path), model, "2024-10-01")

    expected = [
        (EARLY.date(), 2, 1, 1.0, 2.0, 5**0.5),
        (LATE.date(), 1, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(replay_after_crash(spark, make_job, first, second), expected)


def test_each_request_is_served_once_and_matches_batch_output(spark, tmp_path):
    tables = make_df(spark, METADATA, "film_metadata"), make_df(
        spark, LINKS, "film_links"
    )
    text_model = Catalog(*tables, Analyzer()).text_model()
    rating_model = fit_biases(make_df(spark, [(1, 103, 5.0), (2, 105, 1.0)], "ratings"))
    first = [(1, 1, "One", LATE), (2, None, "Unknown", LATE)]
    second = [*first, (3, None, "Twin", EARLY), (3, None, "Twin", EARLY)]

    def make_job():
        return HybridRecommendationsJob(spark, str(tmp_path), text_model, rating_model)

    actual = replay_after_crash(spark, make_job, first, second)
    expected = recommend_hybrid(
        make_df(spark, second, "title_requests"), text_model, rating_model
    )
    assert actual.count() == 8
    assert_same_rows(actual, expected.select(*actual.columns))


def test_later_batches_deduplicate_requests_and_reuse_cached_neighbors(spark, tmp_path):
    tables = make_df(spark, METADATA, "film_metadata"), make_df(
        spark, LINKS, "film_links"
    )
    text_model = Catalog(*tables, Analyzer()).text_model()
    first_request = (1, 1, "Two", LATE)
    SimilarTitlesJob(spark, str(tmp_path), text_model).replay(
        [make_df(spark, [first_request], "title_requests")]
    )
    resumed_job = SimilarTitlesJob(spark, str(tmp_path), text_model)
    resumed_job.comparing = replace(resumed_job.comparing, neighbors=None)
    actual = resumed_job.replay(
        [make_df(spark, [first_request, (2, 7, "Two", EARLY)], "title_requests")]
    )
    assert_same_rows(
        actual.drop("titles"), [(1, 2, [2, 5, 3, 4]), (2, 2, [2, 5, 3, 4])]
    )


def test_backlog_is_split_into_micro_batches_without_data_loss(spark, tmp_path):
    rows = [(user, 1, 3.0, EARLY) for user in range(3)]
    input_dir = f"{tmp_path}/inbox"
    for row in rows:
        make_df(spark, [row], "ratings").coalesce(1).write.mode("append").parquet(
            input_dir
        )
    job = LatestRatingsJob(spark, f"{tmp_path}/job", expire=True)
    job.start(
        read_stream(spark, input_dir, "ratings", batch_bytes=1)
    ).awaitTermination()
    assert len(job.current.versions) == 3
    assert_same_rows(job.result(), rows)
