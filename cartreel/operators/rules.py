"""Generate, filter, validate and apply association rules between sets of products.

A rule splits a frequent itemset into an antecedent and a consequent. Either side may contain
several products. Rule DataFrames keep their four raw counts so that downstream filters stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_except,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    desc,
    every,
    explode,
    forall,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    trunc,
    try_divide,
)

from cartreel.functions.arrays import full_mask, subset_by_mask
from cartreel.functions.numbers import decimal_product, ratio_at_least
from cartreel.operators.baskets import EncodedBaskets
from cartreel.operators.itemsets import (
    Thresholds,
    count_itemsets,
    frequent_itemsets,
    mine_named_itemsets,
)
from cartreel.operators.joins import lookup, repartition_if_small
from cartreel.operators.ranking import first_per_group, top_k
from cartreel.sources.scratch import materialize

RULE_KEY = ["antecedent", "consequent"]
METRIC_COLUMNS = ["support", "confidence", "lift"]


def rule_metrics(
    n_joint: Column, n_antecedent: Column, n_consequent: Column, total: Column
) -> dict[str, Column]:
    """Compute support, confidence and lift from counts; each is null if its denominator is 0."""
    n_joint = n_joint.cast("double")
    return {
        "support": try_divide(n_joint, total),
        "confidence": try_divide(n_joint, n_antecedent),
        "lift": try_divide(n_joint * total, n_antecedent.cast("double") * n_consequent),
    }


def filter_strong_rules(rules: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Keep the rules whose counts pass the thresholds, and add their metrics."""
    count_names = ("baskets", "antecedent_baskets", "consequent_baskets", "total")
    counts = [col(name) for name in count_names]
    return rules.filter(thresholds.is_strong(*counts)).withColumns(
        rule_metrics(*counts)
    )


def _with_itemset_count(
    df: DataFrame,
    itemsets: DataFrame,
    itemset_col: str,
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the basket count of ``itemset_col`` as ``output_col``; null if not in ``itemsets``."""
    counts = itemsets.select(
        *group_cols, col("itemset").alias(itemset_col), col("baskets").alias(output_col)
    )
    return lookup(df, counts, [*group_cols, itemset_col], "left")


def association_rules(
    itemsets: DataFrame,
    thresholds: Thresholds = Thresholds(),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Generate all rules that pass the thresholds from materialized frequent itemsets."""
    itemset, mask = col("itemset"), col("mask")
    candidates = (
        repartition_if_small(itemsets.filter(size(itemset) > 1), "itemset")
        .withColumn("mask", explode(sequence(lit(1), full_mask(itemset) - 1)))
        .withColumn("antecedent", subset_by_mask(itemset, mask))
        .withColumn("consequent", subset_by_mask(itemset, bitwise_not(mask)))
        .drop("mask")
    )
    for side in RULE_KEY:
        candidates = _with_itemset_count(
            candidates, itemsets, side, f"{side}_baskets", group_cols
        )
    return filter_strong_rules(candidates, thresholds)


def confident(rules: DataFrame, min_confidence: float) -> DataFrame:
    """Keep the rules whose confidence is at least ``min_confidence``."""
    n_joint = col("baskets")
    n_antecedent = col("antecedent_baskets")
    return rules.filter(ratio_at_least([n_joint], [n_antecedent], min_confidence))


def rule_report(rules: DataFrame) -> DataFrame:
    """Keep the rule with the shortest antecedent per itemset, breaking ties alphabetically."""
    deduplicated = first_per_group(
        rules, ["itemset"], [size("antecedent"), "antecedent"]
    )
    return deduplicated.select("itemset", *RULE_KEY, "baskets", *METRIC_COLUMNS)


def non_redundant_rules(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Keep the rules with higher confidence than all of their sub-rules.

    A sub-rule has the same consequent and a proper, possibly empty, subset of the antecedent.
    ``improvement`` is the confidence gain over the best sub-rule.
    """
    antecedent = col("antecedent")
    subrules = (
        rules.withColumn("mask", explode(sequence(lit(0), full_mask(antecedent) - 1)))
        .withColumn("part", subset_by_mask(antecedent, col("mask")))
        .withColumn("part_itemset", sort_array(concat("part", "consequent")))
    )
    subrules = _with_itemset_count(subrules, itemsets, "part", "rival_left")
    subrules = _with_itemset_count(subrules, itemsets, "part_itemset", "rival_both")
    n_sub_joint = col("rival_both")
    n_sub_antecedent = coalesce("rival_left", "total")
    is_improvement = decimal_product(
        col("baskets"), n_sub_antecedent
    ) > decimal_product(n_sub_joint, col("antecedent_baskets"))
    return (
        subrules.groupBy(*RULE_KEY, "confidence", "lift")
        .agg(
            every(is_improvement).alias("beats_all"),
            F.max(n_sub_joint / n_sub_antecedent).alias("best"),
        )
        .filter("beats_all")
        .selectExpr(*RULE_KEY, "confidence", "lift", "confidence - best as improvement")
    )


def quarterly_rules(
    encoded: EncodedBaskets, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine rules per calendar quarter; ``is_new`` flags those absent from the previous quarter."""
    group_cols = ["quarter_start"]
    with_quarter = encoded.baskets.withColumn(
        "quarter_start", trunc("purchase_date", "quarter")
    )
    itemsets = mine_named_itemsets(
        replace(encoded, baskets=with_quarter), thresholds, group_cols
    )
    last_seen = lag("quarter_start").over(
        Window.partitionBy(*RULE_KEY).orderBy("quarter_start")
    )
    is_new = ~add_months(last_seen, 3).eqNullSafe(col("quarter_start"))
    return association_rules(itemsets, thresholds, group_cols).withColumn(
        "is_new", is_new
    )


def validate_rules_on_holdout(
    encoded: EncodedBaskets, is_training: Column, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine rules on the training baskets and evaluate them on the holdout baskets.

    ``holds`` is true if the rule's holdout lift still meets the threshold.
    """
    holdout = encoded.baskets.filter(~is_training)
    itemsets = materialize(
        frequent_itemsets(encoded.baskets.filter(is_training), thresholds)
    )
    rules = materialize(
        association_rules(itemsets, thresholds).selectExpr(
            "itemset", *RULE_KEY, "confidence as train_confidence", "lift as train_lift"
        )
    )
    rule_itemsets = rules.select(explode(array("itemset", *RULE_KEY)).alias("itemset"))
    holdout_counts = materialize(count_itemsets(holdout, rule_itemsets))
    for column in ("itemset", *RULE_KEY):
        rules = _with_itemset_count(
            rules, holdout_counts, column, f"n_{column}"
        ).fillna({f"n_{column}": 0})
    counts = [
        col("n_itemset"),
        col("n_antecedent"),
        col("n_consequent"),
        lit(holdout.count()),
    ]
    metrics = rule_metrics(*counts)
    evaluated = rules.select(
        *RULE_KEY,
        "train_confidence",
        "train_lift",
        col("n_itemset").alias("test_baskets"),
        metrics["confidence"].alias("test_confidence"),
        metrics["lift"].alias("test_lift"),
        (metrics["lift"].isNotNull() & thresholds.is_strong(*counts)).alias("holds"),
    )
    return encoded.name_sets(encoded.name_sets(evaluated, "antecedent"), "consequent")


def match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each encoded basket to every rule whose full antecedent it contains.

    The join key is the antecedent's rarest product, so few of the candidate pairs fail the
    containment filter.
    """
    rule_index = materialize(
        rules.select(col("antecedent")[0].alias("trigger"), *RULE_KEY, "confidence")
    )
    candidates = lookup(
        baskets.withColumn("trigger", explode("items")), rule_index, ["trigger"]
    )
    return candidates.filter(
        forall("antecedent", lambda item: array_contains("items", item))
    )


def suggest_products(
    encoded: EncodedBaskets, thresholds: Thresholds, k: int = 10
) -> DataFrame:
    """Mine rules and recommend up to ``k`` products to add to each member's latest basket."""
    rules = association_rules(
        materialize(frequent_itemsets(encoded.baskets, thresholds)), thresholds
    )
    latest_baskets = first_per_group(
        encoded.baskets, ["member_id"], [desc("purchase_date")]
    )
    candidates = (
        match_rules(latest_baskets, rules)
        .withColumn("item", explode(array_except("consequent", "items")))
        .groupBy("member_id", "item")
        .agg(F.max("confidence").alias("confidence"), count("*").alias("n_rules"))
    )
    ranked = top_k(
        encoded.name(candidates, "item"), ["member_id"], [desc("confidence"), "item"], k
    )
    return ranked.select("member_id", "rank", "item", "confidence", "n_rules")
