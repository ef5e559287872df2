"""Property-based tests for the executor-side kernels against brute-force references."""

from collections import Counter
from itertools import combinations, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cartreel.kernels import counting, layout, postings, products
from cartreel.kernels.forests import union_edges
from cartreel.kernels.selection import (
    top_k_cells,
    top_k_candidate_mask,
    kth_highest_score,
    gaps_from_max,
)

seeds = st.integers(0, 10**6)
budgets = st.sampled_from([1, 7, 10**6])
share_strategy = st.sampled_from([0, 0.3, 99])
value_sets = st.sets(st.integers(0, 7)).map(sorted)
INT_LIST_TYPE = pa.list_(pa.int64())


def to_sparse_table(matrix: np.ndarray) -> pa.Table:
    terms = pa.array(
        [list(map(str, np.flatnonzero(row))) for row in matrix], pa.list_(pa.string())
    )
    weights = pa.array([row[row != 0] for row in matrix], pa.list_(pa.float64()))
    return pa.table({"terms": terms, "weights": weights})


def make_sparse_matrix(rng: np.random.Generator, num_rows: int) -> np.ndarray:
    """Return a random document-term matrix with Zipf-distributed document frequencies."""
    return rng.random((num_rows, 30)) * (
        rng.random((num_rows, 30)) < 1 / np.arange(1, 31)
    )


@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.sampled_from([0.25, 0.25 + 1e-12, 0.25 + 1e-9]) | st.floats(0, 1),
            st.integers(0, 3) | st.integers(-(2**62), 2**62),
        )
    )
)
def test_integer_sort_keys_match_stable_sort_on_rounded_scores(entries):
    table = np.array(entries, [("row", "i8"), ("score", "f8"), ("tie", "i8")])
    order = layout.stable_lexsort(
        table["row"], gaps_from_max(table["score"], 9), table["tie"]
    )
    expected = np.lexsort((table["tie"], -table["score"].round(9), table["row"]))
    assert order.tolist() == expected.tolist()


@given(
    st.lists(st.tuples(value_sets, value_sets), min_size=1), st.integers(1, 5), budgets
)
def test_count_cooccurrences(rows, min_count, budget):
    table = pa.table(
        [pa.array(side, INT_LIST_TYPE) for side in zip(*rows)], names=["left", "right"]
    )
    with patch.object(layout, "STRIP_BUDGET", budget):
        batches = list(counting.count_cooccurrences(table, min_count))
    records = [record for batch in batches for record in batch.to_pylist()]
    counts = Counter(pair for left, right in rows for pair in product(left, right))
    expected = [(*pair, n) for pair, n in counts.items() if n >= min_count]
    assert sorted(tuple(record.values()) for record in records) == sorted(expected)


@given(
    st.lists(st.tuples(value_sets, st.integers(1, 3)), min_size=1),
    st.integers(1, 6),
    budgets,
)
def test_mine_frequent_itemsets(rows, min_support, budget):
    baskets, weights = zip(*rows)
    with patch.object(layout, "STRIP_BUDGET", budget):
        batches = counting.mine_frequent_itemsets(
            pa.chunked_array([list(baskets)], INT_LIST_TYPE),
            np.array(weights),
            min_support,
        )
        actual = [
            (tuple(s), n)
            for itemsets, counts in batches
            for s, n in zip(itemsets.to_pylist(), counts)
        ]
    expected = Counter()
    for basket, weight in rows:
        for size in range(1, len(basket) + 1):
            expected.update(dict.fromkeys(combinations(basket, size), weight))
    assert sorted(actual) == sorted(
        entry for entry in expected.items() if entry[1] >= min_support
    )


def collect_scores_above_thresholds(
    queries, targets, threshold_fn, budget, common_share
):
    entries = products.encode_entries(
        to_sparse_table(queries), to_sparse_table(targets)
    )
    with (
        patch.object(layout, "STRIP_BUDGET", budget),
        patch.object(postings, "_COMMON_SHARE", common_share),
    ):
        batches = [
            np.zeros((3, 0), int),
            *postings.scores_above_threshold(*entries, threshold_fn),
        ]
    return map(np.concatenate, zip(*batches))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


@given(
    seeds,
    st.integers(1, 20),
    st.integers(1, 80),
    st.sampled_from([1, 4, 99]),
    budgets,
    share_strategy,
)
def test_rare_term_thresholds_preserve_top_k(
    seed, num_queries, num_targets, k, budget, common_share
):
    rng = np.random.default_rng(seed)
    queries, targets = (
        normalize_rows(make_sparse_matrix(rng, size))
        for size in (num_queries, num_targets)
    )

    def compute_thresholds(partial_scores, num_rows):
        return kth_highest_score(
            partial_scores.rows, partial_scores.values, k, num_rows
        )

    rows, columns, scores = collect_scores_above_thresholds(
        queries, targets, compute_thresholds, budget, common_share
    )
    exact = queries @ targets.T
    actual = np.zeros((num_queries, num_targets))
    actual[rows, columns] = scores
    assert (scores > 0).all()
    np.testing.assert_allclose(scores, exact[rows, columns])
    np.testing.assert_allclose(np.sort(actual)[:, -k:], np.sort(exact)[:, -k:])


@given(seeds, st.integers(1, 20), budgets)
def test_paired_scores(seed, num_rows, budget):
    rng = np.random.default_rng(seed)
    left = make_sparse_matrix(rng, num_rows)
    right = make_sparse_matrix(rng, num_rows)
    rows, columns = rng.integers(0, num_rows, (2, 30))
    with patch.object(layout, "STRIP_BUDGET", budget):
        scores = products.paired_scores(
            to_sparse_table(left), rows, to_sparse_table(right), columns
        )
    np.testing.assert_allclose(scores, (left @ right.T)[rows, columns])


@given(seeds, st.integers(1, 80), st.floats(0.01, 1), budgets, share_strategy)
def test_prefix_filter_has_no_false_negatives(
    seed, num_targets, threshold, budget, common_share
):
    vectors = normalize_rows(
        make_sparse_matrix(np.random.default_rng(seed), num_targets + 20)
    )
    queries, targets = vectors[:25], vectors[20:]
    actual = collect_scores_above_thresholds(
        queries, targets, lambda _, n: np.full(n, threshold), budget, common_share
    )
    rows, columns, scores = actual
    exact = queries @ targets.T
    np.testing.assert_allclose(scores, exact[rows, columns])
    meets_threshold = scores >= threshold - 1e-9
    expected = zip(*np.nonzero(exact >= threshold - 1e-9))
    assert sorted(zip(rows[meets_threshold], columns[meets_threshold])) == list(
        expected
    )


@given(seeds, st.floats(0.05, 0.5))
def test_no_false_negatives_when_common_terms_exceed_bitmask_width(seed, threshold):
    rng = np.random.default_rng(seed)
    vectors = normalize_rows(rng.random((90, 300)) * (rng.random((90, 300)) < 0.04))
    queries, targets = vectors[:30], vectors[30:]
    assert (np.count_nonzero(targets, axis=0) > 2).sum() > 64
    actual = collect_scores_above_thresholds(
        queries, targets, lambda _, n: np.full(n, threshold), 10**6, 0.04
    )
    rows, columns, scores = actual
    exact = queries @ targets.T
    np.testing.assert_allclose(scores, exact[rows, columns])
    assert set(zip(rows, columns)) >= set(zip(*np.nonzero(exact >= threshold)))


@given(seeds, st.integers(1, 90), st.integers(1, 6), st.sampled_from([-9.0, 0.25]))
def test_top_k_cells_treats_rounding_noise_as_ties(seed, num_columns, k, min_score):
    rng = np.random.default_rng(seed)
    exact_scores = rng.integers(-1, 5, (4, num_columns)) / 4
    rows, columns = top_k_cells(
        exact_scores + rng.normal(0, 1e-13, exact_scores.shape), k, min_score, 9
    )
    for row, scores in enumerate(exact_scores):
        ranked = sorted(
            np.flatnonzero(scores >= min_score), key=lambda column: -scores[column]
        )
        assert list(columns[rows == row]) == ranked[:k]


@given(seeds, st.integers(0, 60), st.integers(1, 5))
def test_top_k_candidate_mask_includes_all_ties_at_rank_k(seed, size, k):
    rng = np.random.default_rng(seed)
    rows = np.sort(rng.integers(0, 4, size))
    scores = rng.integers(1, 9, size) * 3.5
    actual = top_k_candidate_mask(rows, scores + rng.normal(0, 1e-13, size), k, 9)
    expected = [
        ((rows == row) & (scores > score)).sum() < k for row, score in zip(rows, scores)
    ]
    assert list(actual) == expected


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_edges(edges):
    labels = list(range(20))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    assert list(union_edges(np.arange(20), *np.array(edges).T)) == labels
