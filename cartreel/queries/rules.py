"""Frequent itemsets and association rules."""

from __future__ import annotations

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartreel.operators import itemsets, pairs, rule_tuning, rules
from cartreel.operators.baskets import EncodedBaskets, filter_basket_lines
from cartreel.operators.completion import evaluate_basket_completion
from cartreel.operators.histories import histories
from cartreel.operators.itemsets import Thresholds
from cartreel.operators.joins import lookup
from cartreel.operators.rules import METRIC_COLUMNS, RULE_KEY
from cartreel.plans.basket_analysis import run_basket_analysis
from cartreel.plans.itemset_refresh import ItemsetTracker, diff_itemsets
from cartreel.queries.common import (
    ACTIONABLE_CONFIDENCE,
    is_before_holdout,
    read_catalog,
    read_film_ratings,
)
from cartreel.session import run_concurrently
from cartreel.sources.results import FILE_FORMATS, read_results, write_results
from cartreel.sources.scratch import materialize, new_output_path
from cartreel.sources.tables import read_table, table_path


def _load_encoded_baskets(spark: SparkSession, data_dir: str) -> EncodedBaskets:
    return EncodedBaskets.of(
        read_table(spark, data_dir, "purchases"), Thresholds().min_count
    )


def _mine_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.mine_itemsets(read_table(spark, data_dir, "purchases"))


def basket_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the basket analysis job end to end and return its report, with one rule per itemset."""
    purchases_path = table_path(data_dir, "purchases")
    return run_basket_analysis(
        spark, purchases_path, new_output_path(spark, "basket-analysis")
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets that meet the minimum support."""
    return _mine_frequent_itemsets(spark, data_dir).selectExpr(
        "itemset", "size(itemset) as n_items", "baskets", "baskets / total as support"
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets and their counts from a sample of baskets. A few may be missed."""
    return itemsets.estimate_itemsets(read_table(spark, data_dir, "purchases"))


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets, flagging the maximal ones as bundle candidates."""
    return itemsets.closed_itemsets(_mine_frequent_itemsets(spark, data_dir))


def refresh_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored frequent itemsets before and after an incremental load of new purchases."""
    purchases = read_table(spark, data_dir, "purchases")
    is_history = is_before_holdout("received_at")
    tracker = ItemsetTracker(spark, new_output_path(spark, "itemset-tracker"))
    tracker.add_load("history", purchases.filter(is_history))
    old_itemsets = tracker.frequent()
    tracker.add_load("recent", purchases.filter(~is_history))
    return diff_itemsets(old_itemsets, tracker.frequent())


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all association rules with a lift of at least 3."""
    return rules.association_rules(_mine_frequent_itemsets(spark, data_dir)).select(
        *RULE_KEY, "baskets", *METRIC_COLUMNS
    )


def non_redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules with higher confidence than every more general rule."""
    mined_itemsets = _mine_frequent_itemsets(spark, data_dir)
    return rules.non_redundant_rules(
        rules.association_rules(mined_itemsets), mined_itemsets
    )


def rule_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each rule's significance, with a multiple-testing correction over all possible rules."""
    products = (
        filter_basket_lines(read_table(spark, data_dir, "purchases"))
        .select("item")
        .distinct()
    )
    mined_itemsets, n_products = run_concurrently(
        spark, partial(_mine_frequent_itemsets, spark, data_dir), products.count
    )
    mined_rules = materialize(rules.association_rules(mined_itemsets))
    tested_rules = rule_tuning.rule_significance(mined_rules, n_products)
    return tested_rules.select(
        *RULE_KEY, "baskets", "log10_p", "log10_q", "significant"
    )


def tune_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rule count and basket coverage for each combination of thresholds."""
    grid = product((0.0003, 0.001, 0.003), (0.0, 0.05, 0.5), (1.5, 3.0))
    candidates = [Thresholds(s, min_confidence=c, min_lift=lift) for s, c, lift in grid]
    return rule_tuning.compare_thresholds(
        _load_encoded_baskets(spark, data_dir).baskets, candidates
    )


def append_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all rules, then the high-confidence ones, in each file format and read them back."""
    mined_rules = materialize(
        rules.association_rules(_mine_frequent_itemsets(spark, data_dir))
    )
    output_dir = new_output_path(spark, "rule-results")
    columns = [*RULE_KEY, *METRIC_COLUMNS]
    runs = {
        "all": mined_rules,
        "confident": rules.confident(mined_rules, ACTIONABLE_CONFIDENCE),
    }

    def append_runs(file_format: str) -> DataFrame:
        path = f"{output_dir}/{file_format}"
        for run, df in runs.items():
            write_results(df.select(*columns), path, run, file_format)
        stored_rules = read_results(
            spark, path, mined_rules.select(*columns).schema, file_format
        )
        return stored_rules.select(
            lit(file_format).alias("file_format"), "run", *columns
        )

    results = run_concurrently(
        spark, *(partial(append_runs, fmt) for fmt in FILE_FORMATS)
    )
    return reduce(DataFrame.union, results)


def quarterly_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules per calendar quarter and flag those absent from the previous quarter."""
    mined_rules = rules.quarterly_rules(_load_encoded_baskets(spark, data_dir))
    return mined_rules.select(
        "quarter_start", *RULE_KEY, "baskets", *METRIC_COLUMNS, "is_new"
    )


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate rules mined from the training period against the holdout baskets."""
    return rules.validate_rules_on_holdout(
        _load_encoded_baskets(spark, data_dir), is_before_holdout("purchase_date")
    )


def basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten products for each member's latest basket using high-confidence rules."""
    thresholds = Thresholds(min_confidence=ACTIONABLE_CONFIDENCE)
    return rules.suggest_products(_load_encoded_baskets(spark, data_dir), thresholds)


def basket_completion_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hit rates of rules and best sellers on a product masked from holdout baskets."""
    encoded_baskets = EncodedBaskets.of(read_table(spark, data_dir, "purchases"))
    thresholds = Thresholds(min_confidence=ACTIONABLE_CONFIDENCE)
    return evaluate_basket_completion(
        encoded_baskets, is_before_holdout("purchase_date"), thresholds
    )


def product_pair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the chi-square statistic for every pair of frequent products."""
    return pairs.pair_statistics(_load_encoded_baskets(spark, data_dir))


def next_visit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential rules that predict what a member buys on their next visit."""
    return pairs.next_visit_rules(_load_encoded_baskets(spark, data_dir)).selectExpr(
        "antecedent as item",
        "consequent as next_item",
        "baskets as transitions",
        *METRIC_COLUMNS,
    )


def co_liked_film_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between pairs of films liked by the same users."""
    linked_films = read_catalog(spark, data_dir).films()
    films = materialize(linked_films.select("catalog_id", "item_id", "title"))
    likes = histories(read_film_ratings(spark, data_dir, films)).filter("liked")
    titles = films.selectExpr("catalog_id as consequent", "title as other_title")
    return lookup(pairs.co_liked_rules(likes), titles, ["consequent"]).selectExpr(
        "antecedent as catalog_id",
        "consequent as other_id",
        "other_title",
        "baskets as users",
        "confidence",
        "lift",
    )
