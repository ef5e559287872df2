"""Tests for baskets, wide tables, frequent itemsets and association rules."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import combinations, permutations

import pyarrow.parquet as pq
import pytest

from cartreel.operators import wide
from cartreel.operators.baskets import (
    EncodedBaskets,
    basket_totals,
    build_first_baskets,
    build_baskets,
)
from cartreel.operators.itemsets import (
    Thresholds,
    closed_itemsets,
    count_itemsets,
    estimate_itemsets,
    frequent_itemsets,
    mine_itemsets,
)
from cartreel.operators.pairs import (
    co_liked_rules,
    count_pairs_tiled,
    count_pairs_in_large_groups,
    pair_statistics,
)
from cartreel.operators.profile import (
    buyer_estimates,
    monthly_buyer_sketches,
    null_profile,
)
from cartreel.operators.rules import association_rules, non_redundant_rules, rule_report
from cartreel.plans.basket_store import BasketStore
from cartreel.plans.itemset_refresh import ItemsetTracker
from cartreel.queries.baskets import approx_product_buyers, top_products
from cartreel.queries.baskets_sql import EXACT_PRODUCT_BUYERS
from cartreel.queries.rules_sql import FREQUENT_ITEMSETS
from cartreel.sources.scratch import materialize
from cartreel.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_df,
    connect_duckdb,
    tuples,
    write_tables,
)

DAY, DAY_TEXT = date(2024, 3, 4), "2024-03-04"
ITEMSETS_SCHEMA = "itemset array<string>, baskets bigint, total bigint"

EDGE_CASE_NAMES = ["", "Milk", "a.b `c` 'd' \\", "milk", "milk ", "～", "😀"]
EDGE_CASE_PURCHASES = [
    *((1, DAY_TEXT, name) for name in EDGE_CASE_NAMES),
    (1, "03-04-2024", "milk"),
    (1, DAY_TEXT, None),
    (-5, DAY_TEXT, None),
    (2**41, "25-04-2024", "tea"),
    (None, DAY_TEXT, "tea"),
    (-9, "pending", "jam"),
    (-9, None, "tea"),
]
EDGE_CASE_BASKETS = [(1, DAY, EDGE_CASE_NAMES), (2**41, date(2024, 4, 25), ["tea"])]


def make_purchases_df(spark, baskets):
    member_baskets = (
        baskets.items() if isinstance(baskets, dict) else enumerate(baskets)
    )
    rows = [
        (member, DAY_TEXT, item) for member, items in member_baskets for item in items
    ]
    return make_df(spark, rows, "purchases")


def make_random_baskets(seed, count):
    """Generate baskets with one near-universal product and others of gradually lower frequency."""
    rng = random.Random(seed)
    probabilities = dict(
        zip("abcdefghij", [0.95, 0.6, 0.6, 0.5, 0.5, 0.4, 0.3, 0.2, 0.1, 0.02])
    )
    baskets = (
        [item for item, p in probabilities.items() if rng.random() < p]
        for _ in range(count)
    )
    return [items for items in baskets if items]


def brute_force_itemsets(baskets, min_count=1):
    counts = Counter(
        subset
        for items in baskets
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    return [
        (list(subset), count) for subset, count in counts.items() if count >= min_count
    ]


def test_baskets_compare_names_exactly_and_drop_incomplete_rows(spark):
    purchases = make_df(spark, EDGE_CASE_PURCHASES, "purchases")
    assert_same_rows(build_baskets(purchases), EDGE_CASE_BASKETS)
    assert_same_rows(build_first_baskets(purchases, 1), EDGE_CASE_BASKETS[:1])
    assert tuples(basket_totals(purchases)) == [(14, 9, 3, 2)]
    assert tuples(basket_totals(purchases.limit(0))) == [(0, 0, 0, 0)]


def test_null_profile_counts_nan_but_not_blank_strings(spark):
    df = make_df(
        spark, [("", float("nan")), (" ", None), ("x", 1.0)], "`a.b` string, c double"
    )
    assert tuples(null_profile(df)) == [("a.b", 3, 0, False), ("c", 3, 2, True)]
    assert tuples(null_profile(df.limit(0))) == [
        ("a.b", 0, 0, False),
        ("c", 0, 0, False),
    ]


def test_wide_table_round_trips_to_baskets(spark, tmp_path):
    purchases = make_df(spark, EDGE_CASE_PURCHASES, "purchases")
    matrix = wide.basket_matrix(purchases, f"{tmp_path}/matrix")
    assert_same_rows(wide.wide_to_baskets(matrix), EDGE_CASE_BASKETS)
    assert (1, DAY, 1, 1, 1, 0, 2, 1, 0, 1, 1) in tuples(matrix.select())
    one_hot_rows = tuples(wide.one_hot(purchases, f"{tmp_path}/flags").select())
    assert Counter(sum(row[2:]) for row in one_hot_rows) == {1: 12, 0: 2}


def test_wide_table_splits_columns_across_parts(spark, tmp_path):
    purchases = make_df(spark, EDGE_CASE_PURCHASES, "purchases")
    wide.basket_matrix(purchases, f"{tmp_path}/matrix", part_width=4)
    matrix = wide.WideTable.load(spark, f"{tmp_path}/matrix")
    assert (1, DAY, 1, 1, 1, 0, 2, 1, 0, 1, 1) in tuples(matrix.select())
    assert_same_rows(wide.wide_to_baskets(matrix), EDGE_CASE_BASKETS)
    expected = [(1, 9, [0, 1, 2, 4, 5, 7, 8], [1, 1, 1, 2, 1, 1, 1]), (-5, 9, [], [])]
    sparse_df = wide.to_sparse_rows(matrix).drop("purchase_date")
    assert_same_rows(sparse_df, [*expected, (2**41, 9, [6], [1])])
    selected_df = matrix.select(["tea", "milk", "unsold"]).drop("purchase_date")
    assert_same_rows(selected_df, [(1, 2, 0), (-5, 0, 0), (2**41, 0, 1)])
    assert all("part-00001/" in file for file in selected_df.inputFiles())

    one_hot_table = wide.one_hot(purchases, f"{tmp_path}/flags", part_width=4)
    assert Counter(sum(row[2:]) for row in tuples(one_hot_table.select())) == {
        1: 12,
        0: 2,
    }
    item_index = {
        name: i for i, name in enumerate(sorted([*EDGE_CASE_NAMES, "jam", "tea"]))
    }
    decoded_df = wide.decode_one_hot(one_hot_table).drop("purchase_date")
    assert_same_rows(
        decoded_df,
        [(member, 9, item_index.get(item)) for member, _, item in EDGE_CASE_PURCHASES],
    )


def test_large_matrix_stores_one_column_per_product_and_one_row_per_basket(
    spark, tmp_path
):
    rows = [
        (product % 7, DAY_TEXT, f"p{product:04d}") for product in [*range(2500), 1000]
    ]
    wide.basket_matrix(
        make_df(spark, [*rows, (7, DAY_TEXT, None)], "purchases"), str(tmp_path)
    )
    parts = [
        pq.read_table(part).sort_by("member_id")
        for part in sorted(tmp_path.glob("part-*"))
    ]
    assert [part["member_id"].to_pylist() for part in parts] == [list(range(8))] * 3
    actual = [
        (name, part[name].to_pylist())
        for part in parts
        for name in part.column_names[2:]
    ]
    columns = pq.read_table(tmp_path / "columns").sort_by("item")
    counts = Counter(rows)
    assert actual == [
        (name, [counts[member, DAY_TEXT, item] for member in range(8)])
        for name, item in tuples(columns.select(["column_name", "item"]))
    ]
    assert len(dict(actual)) == 2500


def test_all_null_products_yield_no_product_columns(spark, tmp_path):
    purchases = make_df(spark, [(1, DAY_TEXT, None)], "purchases")
    one_hot_table = wide.one_hot(purchases, f"{tmp_path}/flags")
    matrix = wide.basket_matrix(purchases, f"{tmp_path}/matrix")
    assert tuples(wide.decode_one_hot(one_hot_table)) == [(1, DAY, 0, None)]
    assert tuples(wide.to_sparse_rows(matrix)) == [(1, DAY, 0, [], [])]


def test_top_products_breaks_ties_by_name(spark, tmp_path):
    names = [*"kjihgfedc", *["b", "B", "b "] * 2, *["z", None] * 3]
    data_dir = write_tables(tmp_path, purchases=[(None, None, name) for name in names])
    expected = [
        ("z", 3),
        ("B", 2),
        ("b", 2),
        ("b ", 2),
        *((name, 1) for name in "cdefgh"),
    ]
    assert_same_rows(
        top_products(spark, data_dir), [(n, *row) for n, row in enumerate(expected, 1)]
    )


def test_thresholds_are_exact_and_validated():
    assert [Thresholds(0.0003, 1).needed(n) for n in (0, 10_000, 10_001)] == [1, 3, 4]
    assert Thresholds(0.07, 1).needed(100) == 7
    with pytest.raises(ValueError):
        Thresholds(min_count=0)


def test_rules_support_multi_item_antecedents_and_consequents(spark):
    breakfast = ["bread", "jam", "tea"]
    others = [
        ["bread", "milk"],
        ["bread"],
        ["milk", "tea"],
        ["milk"],
        ["milk", "milk"],
        ["milk "],
    ]
    thresholds = Thresholds(min_support=0.25, min_count=1)
    itemsets = mine_itemsets(
        make_purchases_df(spark, [breakfast, breakfast, *others]), thresholds
    )
    assert itemsets.count() == 8
    rules = association_rules(itemsets, thresholds)
    expected_rules = [(["jam"], ["bread", "tea"]), (["bread", "tea"], ["jam"])]
    assert_same_rows(rules.select("antecedent", "consequent"), expected_rules)
    assert_same_rows(
        rule_report(rules), [(breakfast, *expected_rules[0], 2, 0.25, 1.0, 4.0)]
    )
    non_redundant = [
        (*expected_rules[0], 1.0, 4.0, 0.75),
        (*expected_rules[1], 1.0, 4.0, 1 / 3),
    ]
    assert_same_rows(non_redundant_rules(rules, itemsets), non_redundant)
    closed = [
        (["bread"], 4, False),
        (["milk"], 4, True),
        (["tea"], 3, False),
        (breakfast, 2, True),
    ]
    assert_same_rows(closed_itemsets(itemsets), closed)


def test_rule_metrics_on_known_counts(spark):
    # Joint, antecedent and consequent counts (out of 14,963 baskets), then confidence and lift.
    cases = [
        (5, 102, 239, 0.049019607843137254, 3.0689556157190907),
        (8, 256, 134, 0.03125, 3.4895055970149254),
        (5, 106, 48, 0.04716981132075471, 14.704205974842766),
        (6, 100, 265, 0.06, 3.3878490566037733),
        (5, 1827, 12, 0.002736726874657909, 3.4124703521255246),
    ]
    rows = [
        (itemset, count, 14_963)
        for i, case in enumerate(cases)
        for itemset, count in zip(([f"a{i}", f"b{i}"], [f"a{i}"], [f"b{i}"]), case)
    ]
    rules = association_rules(make_df(spark, rows, ITEMSETS_SCHEMA)).filter(
        "antecedent < consequent"
    )
    assert_same_rows(
        rules.select("confidence", "lift"), [case[3:] for case in cases], 1e-12
    )


def test_frequent_itemsets_match_brute_force_per_group(any_spark):
    groups = {"busy": make_random_baskets(1, 400), "quiet": make_random_baskets(2, 30)}
    rows = [(name, items) for name, baskets in groups.items() for items in baskets]
    baskets_df = materialize(
        make_df(any_spark, rows, "shop string, items array<string>")
    )
    thresholds = Thresholds(min_support=0.05, min_count=3)
    expected = [
        (name, *itemset_count, len(baskets))
        for name, baskets in groups.items()
        for itemset_count in brute_force_itemsets(
            baskets, thresholds.needed(len(baskets))
        )
    ]
    assert max(len(row[1]) for row in expected) >= 5
    assert_same_rows(frequent_itemsets(baskets_df, thresholds, by=["shop"]), expected)


def test_large_baskets_are_fully_counted_without_combinatorial_explosion(any_spark):
    all_items = [f"p{i:03}" for i in range(120)]
    baskets = [all_items] * 4 + [[name] for name in all_items] + [all_items[::50]]
    actual = mine_itemsets(make_purchases_df(any_spark, baskets)).filter(
        "size(itemset) > 1"
    )
    expected = [
        (subset, 5)
        for subset, _ in brute_force_itemsets([all_items[::50]])
        if len(subset) > 1
    ]
    assert_same_rows(actual.drop("total"), expected)


def test_counts_candidate_itemsets(spark):
    baskets = make_random_baskets(3, 60)
    expected = brute_force_itemsets(baskets)[::3]
    candidates_df = make_df(
        spark, [*expected, *expected, (["a", "z"],)], ITEMSETS_SCHEMA
    )
    baskets_df = make_df(spark, [(items,) for items in baskets], "items array<string>")
    assert_same_rows(count_itemsets(baskets_df, candidates_df), expected)


def test_pair_statistics_include_products_never_bought_together(spark):
    baskets = [["all", "x"]] * 5 + [["all", "y"]] * 5
    expected = [
        ("all", "x", 5, 5.0, 1.0, None),
        ("all", "y", 5, 5.0, 1.0, None),
        ("x", "y", 0, 2.5, 0.0, 10.0),
    ]
    assert_same_rows(
        pair_statistics(EncodedBaskets.of(make_purchases_df(spark, baskets))), expected
    )


def test_tiled_counts_prune_infrequent_pairs_of_large_group_despite_hot_items(cramped):
    groups = [{0, 1, 2 + group % 20} for group in range(300)] + [set(range(100))]
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    group_items_df = materialize(make_df(cramped, rows, "group_id bigint, item bigint"))
    counts = Counter(pair for items in groups for pair in permutations(items, 2))
    frequent = {pair: count for pair, count in counts.items() if count >= 5}

    emitted = Counter(
        (left, right) for left, right, _ in tuples(count_pairs_tiled(group_items_df, 5))
    )
    assert emitted.keys() == frequent.keys()
    assert emitted[0, 1] > 1
    total_counts = tuples(count_pairs_in_large_groups(group_items_df, 5))
    assert sorted(total_counts) == sorted(
        (*pair, count) for pair, count in frequent.items()
    )


def test_co_liked_rules_handle_skewed_users_and_films(any_spark):
    rng = random.Random(4)
    films_by_user = [{0, *rng.sample(range(12), 2)} for _ in range(250)] + [
        set(range(60))
    ] * 3
    likes = [(user, film) for user, films in enumerate(films_by_user) for film in films]
    rules = co_liked_rules(
        make_df(any_spark, likes, "user_id bigint, catalog_id bigint"),
        Thresholds(0, 3, 0, 1.2),
    )
    like_counts = Counter(film for _, film in likes)
    pair_counts = Counter(
        pair for films in films_by_user for pair in permutations(films, 2)
    )
    expected = [
        (a, b, n)
        for (a, b), n in pair_counts.items()
        if n >= 3 and 5 * n * len(films_by_user) >= 6 * like_counts[a] * like_counts[b]
    ]
    assert_same_rows(rules.select("antecedent", "consequent", "baskets"), expected)


def test_sampled_itemsets_are_within_error_bounds(spark):
    data_dir = get_data_dir("sf0.01")
    thresholds = Thresholds(min_support=0.006)
    exact_rows = connect_duckdb(data_dir).sql(FREQUENT_ITEMSETS).fetchall()
    exact_counts = {tuple(itemset): baskets for itemset, _, baskets, _ in exact_rows}
    purchases = read_table(spark, data_dir, "purchases")
    min_count = thresholds.needed(build_baskets(purchases).count())
    estimates = {
        tuple(s): n for s, n in tuples(estimate_itemsets(purchases, thresholds))
    }
    assert {
        s for s, n in exact_counts.items() if n >= 2 * min_count
    } <= estimates.keys()
    assert all(exact_counts[s] >= min_count / 2 for s in estimates)
    errors = [
        abs(n - exact_counts[s]) / max(min_count / 2, exact_counts[s] / 4)
        for s, n in estimates.items()
    ]
    assert max(errors) > 0
    assert sum(error <= 1 for error in errors) >= 0.95 * len(estimates)


def test_duplicate_rows_in_one_basket_do_not_reduce_sampling_rate(spark):
    baskets = make_random_baskets(6, 80)
    duplicates_df = spark.range(200_000).selectExpr(
        "0L", f"'{DAY_TEXT}'", f"'{baskets[0][0]}'", "null"
    )
    thresholds = Thresholds(min_support=0.3)
    actual = estimate_itemsets(
        make_purchases_df(spark, baskets).union(duplicates_df), thresholds
    )
    exact_counts = brute_force_itemsets(baskets, thresholds.needed(len(baskets)))
    assert_same_rows(
        actual, [(itemset, float(count)) for itemset, count in exact_counts]
    )


def test_buyer_estimates_are_within_error_bounds(spark):
    data_dir = get_data_dir("sf0.01")
    expected = {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir).sql(EXACT_PRODUCT_BUYERS).fetchall()
    }
    actual = {
        row[:2]: row[2:] for row in tuples(approx_product_buyers(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for key, (row_count, buyer_count) in expected.items():
        assert actual[key] == (row_count, pytest.approx(buyer_count, rel=0.05, abs=1))


def test_buyers_are_deduplicated_across_months_and_loads(spark):
    loads = (
        EDGE_CASE_PURCHASES,
        [(2**41, "2024-04-01", "tea"), (2**41, "2024-05-01", "tea")],
    )
    first, second = (
        monthly_buyer_sketches(make_df(spark, rows, "purchases")) for rows in loads
    )
    expected = [
        ("tea", "2024-04", 2, 1),
        ("tea", "2024-05", 1, 1),
        ("tea", "all", 3, 1),
    ]
    assert_same_rows(
        buyer_estimates(first.union(second)).filter("item = 'tea'"), expected
    )


def test_merge_load_upserts_late_rows_and_is_idempotent(spark, tmp_path):
    march = datetime(2024, 3, 5)
    may = datetime(2024, 5, 5)
    first_load = make_df(spark, [(1, DAY_TEXT, "tea", march)] * 2, "purchases")
    late_row = (1, "03-04-2024", "jam", may)
    new_row = (2, "2024-05-04", "tea", may)
    second_load = make_df(spark, [late_row, new_row], "purchases")
    loads = [
        ("march", first_load),
        ("may", second_load),
        ("may", second_load),
        ("march", first_load),
    ]
    merged = [BasketStore(spark, str(tmp_path)).merge_load(*load) for load in loads]
    assert merged == [True, True, False, False]
    expected = [
        (1, DAY, ["jam", "tea"], 3, may),
        (2, date(2024, 5, 4), ["tea"], 1, may),
    ]
    assert_same_rows(BasketStore(spark, str(tmp_path)).read(), expected)


def test_tracked_itemsets_stay_exact_across_incremental_loads(spark, tmp_path):
    thresholds = Thresholds(min_support=0.15, min_count=2)
    loads = {
        "history": dict(enumerate(make_random_baskets(5, 200))),
        "a new pair, also in old baskets": {
            member: ["x", "y"] for member in range(170, 215)
        },
        "uses up the headroom": {member: ["i"] for member in range(5, 40)},
        "crashed after the baskets": {member: ["h", "x"] for member in range(20)},
    }
    baskets, mined = {}, []
    for load_id, load in loads.items():
        tracker = ItemsetTracker(spark, str(tmp_path), thresholds)
        if load_id.startswith("crashed"):
            tracker.baskets.merge_load(load_id, make_purchases_df(spark, load))
        for _ in range(2):
            tracker.add_load(load_id, make_purchases_df(spark, load))
        for member, items in load.items():
            baskets.setdefault(member, set()).update(items)
        expected = brute_force_itemsets(
            baskets.values(), thresholds.needed(len(baskets))
        )
        assert_same_rows(tracker.frequent(), expected)
        mined.append(tracker.versions.latest_notes()["mined"])
    assert mined == [True, False, True, True]
