"""Tests for queries that use learned factors, checked against the trained model and source tables."""

import numpy as np
import pytest

from cartreel.queries import recommendations_sql
from tests.support import assert_same_rows, connect_duckdb, tuples

needs = pytest.mark.needs


@needs("hybrid_recommendation_job", "stream_hybrid_recommendations")
def test_streaming_hybrid_recommendations_match_batch(result):
    streamed = result("stream_hybrid_recommendations")
    batch = result("hybrid_recommendation_job")
    assert_same_rows(streamed, batch.select(streamed.column_names), 1e-7)


@needs("user_top_films", "approx_user_top_films")
def test_approximate_top_films_have_high_recall(result):
    exact, approx = (
        result(name).to_pandas() for name in ("user_top_films", "approx_user_top_films")
    )
    min_exact_score = approx.user_id.map(exact.groupby("user_id").score.min())
    assert (
        len(approx) == len(exact)
        and (approx.score >= min_exact_score - 1e-7).mean() >= 0.9
    )


@needs("member_product_recommendations")
def test_member_recommendation_hit_rate_is_comparable_to_best_seller_baseline(
    result, tables
):
    baseline = connect_duckdb(tables).sql(recommendations_sql.BEST_SELLER_HIT_RATE)
    [(expected_count, baseline_hit_rate)] = baseline.fetchall()
    recommendations = result("member_product_recommendations").to_pandas()
    assert (
        len(recommendations) == expected_count
        and recommendations.bought_later.mean() >= 0.8 * baseline_hit_rate
    )
