"""Tests for joins, ranking, connected components and vector search on small and large code paths."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from cartreel.operators.components import connected_components
from cartreel.operators.joins import lookup
from cartreel.operators.ranking import with_row_number, preview, top_k
from cartreel.session import BROADCAST_BYTES_KEY, TASK_ENTRIES_KEY
from cartreel.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, tuples


@pytest.fixture
def unmerged(spark):
    """Return a session with broadcast joins and shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("key", ["struct(id as a, -id as b)", "array(id, -id)"])
def test_salted_lookup_supports_computed_composite_keys(cramped, key):
    fact_df = cramped.range(4).selectExpr("id", f"{key} as key")
    lookup_df = materialize(
        fact_df.filter("id > 1").selectExpr("key", "10 * id as value")
    )
    actual = lookup(fact_df, lookup_df, ["key"], "left").drop("key")
    assert_same_rows(actual, [(0, None), (1, None), (2, 20), (3, 30)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(cramped, how):
    fact_df = cramped.range(3000).selectExpr(
        "case id % 3 when 0 then 7 when 1 then id % 50 end as key",
        "id div 2 as payload",
    )
    lookup_df = materialize(
        cramped.range(40).selectExpr("int(id) as key", "id * 2 as value")
    )
    assert_same_rows(
        lookup(fact_df, lookup_df, ["key"], how), fact_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("hot_key", "payload"), [("7", "id"), ("null", "id"), ("7", "0")]
)
def test_salted_lookup_distributes_hot_key_even_with_duplicate_rows(
    unmerged, hot_key, payload
):
    ids_df = unmerged.range(200_000, numPartitions=64)
    fact_df = ids_df.selectExpr(
        f"if(id % 3 > 0, {hot_key}, id) as key", f"{payload} as payload"
    )
    lookup_df = materialize(unmerged.range(1000).selectExpr("id as key", "id as value"))
    partition_counts = (
        lookup(fact_df, lookup_df, ["key"], "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in tuples(partition_counts)) < 200_000 / 3


def test_lookup_broadcasts_only_below_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = materialize(session.range(5000))
    for threshold, expect_shuffle in (("1000000", False), ("1000", True)):
        session.conf.set(BROADCAST_BYTES_KEY, threshold)
        plan = (
            lookup(session.range(10), lookup_df, ["id"])
            ._jdf.queryExecution()
            .executedPlan()
        )
        assert ("SortMergeJoin" in plan.toString()) == expect_shuffle


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id % 2 as side", "id"), ["side"], [desc("id")], 2
    )
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])


def test_row_numbers_are_consecutive_across_range_partitions(unmerged):
    numbered_df = with_row_number(unmerged.range(500), [desc("id")], "place")
    assert_same_rows(numbered_df, [(value, 500 - value) for value in range(500)])


def test_preview_handles_short_and_empty_tables(spark):
    assert tuples(preview(spark.range(2), [-col("id")], 5)) == [(1, 1), (2, 0)]
    assert tuples(preview(spark.range(0), ["id"], 5)) == []


@pytest.mark.parametrize("task_entries", ["2000000", "16"])
def test_connected_components_handle_long_chains_and_large_stars(
    unmerged, task_entries
):
    unmerged.conf.set(TASK_ENTRIES_KEY, task_entries)
    chain = random.Random(1).sample(range(-500, 500), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((2**40, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    expected += [(node, 1000) for node in [*range(1001, 1300), 2**40]]
    actual = connected_components(
        make_df(unmerged, edges * 2, "node bigint, other bigint")
    )
    assert_same_rows(actual, expected)


def make_search_inputs(spark, queries, targets, excluded):
    def materialize_vectors(vectors, prefix):
        rows = list(enumerate(vectors.tolist()))
        return materialize(
            make_df(spark, rows, f"{prefix}_id bigint, vector array<double>")
        )

    excluded_df = make_df(spark, excluded, "query_id bigint, target_id bigint")
    return (
        materialize_vectors(queries, "query"),
        materialize_vectors(targets, "target"),
        excluded_df,
    )


def brute_force_search(queries, targets, excluded, k):
    excluded_pairs, results = set(excluded), []
    for query, scores in enumerate(np.round(queries @ targets.T, 12).tolist()):
        candidates = [
            target
            for target in range(len(targets))
            if (query, target) not in excluded_pairs
        ]
        ranked = sorted(candidates, key=lambda target: -scores[target])[:k]
        results += [
            (query, rank, target, scores[target])
            for rank, target in enumerate(ranked, 1)
        ]
    return results
