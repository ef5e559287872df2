"""Threshold comparison and statistical significance testing for association rules."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    concat,
    conv,
    desc,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    log10,
    size,
    struct,
    when,
    zeroifnull,
)

from cartreel.kernels.chances import log_hypergeom_tail
from cartreel.operators.itemsets import Thresholds, frequent_itemsets
from cartreel.operators.joins import lookup, partition_by
from cartreel.operators.ranking import running_min, running_total
from cartreel.operators.rules import association_rules
from cartreel.sources.scratch import materialize

_RULE_COUNT_COLUMNS = ("baskets", "antecedent_baskets", "consequent_baskets", "total")
_SUMMARY_COLUMNS = ("itemsets", "rules", "products", "covered_baskets")

# The threshold configs that a row passes are encoded as a bitmask in one signed long.
_CONFIGS_PER_MASK = 63


def compare_thresholds(baskets: DataFrame, configs: Sequence[Thresholds]) -> DataFrame:
    """Count the frequent ``itemsets``, ``rules`` and recommended ``products`` for each config.

    ``covered_baskets`` counts the baskets that contain some rule's antecedent but not all of its
    consequent. The materialized, encoded ``baskets`` are mined once, at the minimum thresholds.
    """
    min_thresholds = Thresholds(*map(min, zip(*map(astuple, configs))))
    itemsets = materialize(frequent_itemsets(baskets, min_thresholds))
    rules = materialize(association_rules(itemsets, min_thresholds))
    batches = batched(configs, _CONFIGS_PER_MASK)
    return reduce(
        DataFrame.union,
        (_summarize_thresholds(baskets, itemsets, rules, batch) for batch in batches),
    )


def _summarize_thresholds(
    baskets: DataFrame,
    itemsets: DataFrame,
    rules: DataFrame,
    configs: Sequence[Thresholds],
) -> DataFrame:
    counts = [col(name) for name in _RULE_COUNT_COLUMNS]
    frequent_flags = [config.is_frequent(counts[0], counts[-1]) for config in configs]
    strong_flags = [
        flag & config.is_strong(*counts)
        for flag, config in zip(frequent_flags, configs)
    ]
    rules = materialize(
        rules.select("antecedent", "consequent", _build_bitmask(strong_flags))
    )
    rule_items = rules.select("antecedent", explode("consequent").alias("item"), "mask")
    mask_dfs = (
        itemsets.select(_build_bitmask(frequent_flags)),
        rules.select("mask"),
        rule_items.groupBy("item").agg(bit_or("mask").alias("mask")).select("mask"),
    )
    count_dfs = [
        df.withColumn(name, lit(1)) for name, df in zip(_SUMMARY_COLUMNS, mask_dfs)
    ]
    # The zero mask guarantees an output row for every config, even if nothing passes.
    count_dfs += [
        _compute_coverage(baskets, rule_items),
        baskets.sparkSession.range(1).toDF("mask"),
    ]
    counts_by_mask = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            count_dfs,
        )
        .groupBy("mask")
        .agg(*(F.sum(name).alias(name) for name in _SUMMARY_COLUMNS))
        .withColumn("choice", explode(lit(list(range(len(configs))))))
    )
    pass_bit = getbit("mask", "choice")
    param_names = ("min_support", "min_confidence", "min_lift")
    totals = (
        zeroifnull(F.sum(pass_bit * col(name))).alias(name) for name in _SUMMARY_COLUMNS
    )
    param_values = {
        name: [float(getattr(config, name)) for config in configs]
        for name in param_names
    }
    param_cols = (
        lit(param_values[name])[col("choice")].alias(name) for name in param_names
    )
    return (
        counts_by_mask.groupBy("choice")
        .agg(*totals)
        .select(*param_cols, *_SUMMARY_COLUMNS)
    )


def _build_bitmask(conditions: Sequence[Column]) -> Column:
    bits = (when(condition, "1").otherwise("0") for condition in reversed(conditions))
    return conv(concat(*bits), 2, 10).cast("long").alias("mask")


def _compute_coverage(baskets: DataFrame, rule_items: DataFrame) -> DataFrame:
    """Return ``covered_baskets`` counts with the ``mask`` of configs that recommend a new product.

    Baskets and antecedents are deduplicated, so each pair is checked once however many rules share
    the antecedent. The join key is the antecedent's rarest product, which limits false candidates.
    """
    antecedent_index = materialize(
        rule_items.groupBy("antecedent", "item")
        .agg(bit_or("mask").alias("mask"))
        .groupBy("antecedent", "mask")
        .agg(collect_list("item").alias("offered"))
        .groupBy("antecedent")
        .agg(collect_list(struct("mask", "offered")).alias("offers"))
        .withColumn("trigger", col("antecedent")[0])
    )
    distinct_baskets = partition_by(
        materialize(baskets.groupBy("items").count()), "items"
    )
    candidates = lookup(
        distinct_baskets.withColumn("trigger", explode("items")),
        antecedent_index,
        ["trigger"],
    )
    has_new_item = "exists(offer.offered, item -> not array_contains(items, item))"
    mask_expr = f"aggregate(offers, 0L, (mask, offer) -> mask | if({has_new_item}, offer.mask, 0))"
    return (
        candidates.filter("forall(antecedent, item -> array_contains(items, item))")
        .groupBy("items", col("count").alias("covered_baskets"))
        .agg(expr(f"bit_or({mask_expr}) as mask"))
        .drop("items")
    )


def rule_significance(
    rules: DataFrame, n_products: int, alpha: float = 0.05
) -> DataFrame:
    """Add ``log10_p``, ``log10_q`` and ``significant`` (q <= ``alpha``) to materialized rules.

    p comes from a one-sided Fisher's exact test of independence between antecedent and consequent.
    q is the false discovery rate (Benjamini and Hochberg, 1995) among all possible rules of the
    same size over ``n_products``. Rules not in the input are assumed to be the least significant.
    """
    marginals = [col(name) for name in _RULE_COUNT_COLUMNS[1:3]]
    temp_cols = {
        "size": size("itemset"),
        "fewer": least(*marginals),
        "more": greatest(*marginals),
    }
    rules = rules.withColumns(temp_cols)
    count_cols = ["baskets", "fewer", "more", "total"]

    def add_p_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_p = log_hypergeom_tail(*(batch[name].to_numpy() for name in count_cols))
            yield batch.append_column("log10_p", pa.array(log_p / np.log(10)))

    # Test and rank each distinct contingency table once, so A -> B and B -> A agree exactly.
    contingency_tables = rules.groupBy("size", *count_cols).count()
    p_values = contingency_tables.mapInArrow(
        add_p_values, contingency_tables.withColumn("log10_p", lit(0.0)).schema
    )
    ranked = running_total(
        materialize(p_values), ["size"], ["log10_p", *count_cols], "count", "rank"
    )
    log_binomial_step = f"(sum, i) -> sum + log10(({n_products} - i + 1) / i)"
    log_n_tests = expr(
        f"aggregate(sequence(1, size), log10(pow(2, size) - 2), {log_binomial_step})"
    )
    adjusted = ranked.withColumn("rate", col("log10_p") + log_n_tests - log10("rank"))
    monotonic = running_min(adjusted, ["size"], [desc("rank")], "rate", "lowest")
    q_values = monotonic.selectExpr(
        "size", *count_cols, "log10_p", "least(lowest, 0D) as log10_q"
    )
    scored_rules = lookup(rules, materialize(q_values), ["size", *count_cols]).drop(
        *temp_cols
    )
    return scored_rules.withColumn(
        "significant", col("log10_q") <= np.log10(alpha).item()
    )
