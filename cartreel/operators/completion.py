"""Leave-one-out evaluation of basket completion on later baskets.

In each test basket with at least two products, every product is held out in turn as one *trial*.
Recommendation lists are never built, since the metrics only need the held-out product's rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
)

from cartreel.operators.baskets import BASKET_KEY, EncodedBaskets
from cartreel.operators.itemsets import Thresholds, frequent_itemsets
from cartreel.operators.joins import lookup
from cartreel.operators.ranking import with_row_number
from cartreel.operators.rules import association_rules, match_rules
from cartreel.session import run_concurrently
from cartreel.sources.scratch import materialize


def evaluate_basket_completion(
    encoded: EncodedBaskets,
    is_training: Column,
    thresholds: Thresholds,
    max_k: int = 10,
) -> DataFrame:
    """Compute hit rate and mean reciprocal rank at each ``k`` for ``rules`` and ``best_sellers``.

    Both methods are fit on the training baskets only. The baskets must be encoded without
    filtering out any products.
    """
    training = encoded.baskets.filter(is_training)
    test = encoded.baskets.filter(~is_training & (size("items") > 1))
    num_trials, rule_outcomes, best_seller_outcomes = run_concurrently(
        test.sparkSession,
        lambda: test.agg(F.sum(size("items"))).first()[0] or 0,
        lambda: _rule_outcomes(encoded, training, test, thresholds),
        lambda: _best_seller_outcomes(encoded, training, test),
    )

    def summarize(method: str, outcomes: DataFrame) -> DataFrame:
        def aggregate_at_k(k: int) -> Column:
            is_hit = col("rank") <= k
            reciprocal_rank_sum = coalesce(
                F.sum(when(is_hit, 1 / col("rank"))), lit(0.0)
            ).alias("credit")
            return struct(
                lit(k).alias("k"), count_if(is_hit).alias("hits"), reciprocal_rank_sum
            )

        metrics_by_k = array(*map(aggregate_at_k, range(1, max_k + 1))).alias("depths")
        return (
            outcomes.agg(count("*").alias("answered"), metrics_by_k)
            .select("answered", inline("depths"))
            .selectExpr(
                f"'{method}' as method",
                "k",
                f"{num_trials}L as trials",
                "answered",
                "hits",
                f"try_divide(hits, {num_trials}) as hit_rate",
                f"try_divide(credit, {num_trials}) as mrr",
            )
        )

    return summarize("rules", rule_outcomes).unionByName(
        summarize("best_sellers", best_seller_outcomes)
    )


def _rule_outcomes(
    encoded: EncodedBaskets,
    training: DataFrame,
    test: DataFrame,
    thresholds: Thresholds,
) -> DataFrame:
    """Return the held-out product's ``rank``, or null, for each trial with any recommendation.

    Rules are matched once against the full basket. A consequent that is in the basket counts only
    in that product's trial. Any other counts in every trial that leaves its antecedent intact.
    """
    rules = association_rules(
        materialize(frequent_itemsets(training, thresholds)), thresholds
    )
    matches = match_rules(test, rules).withColumn("code", explode("consequent"))
    held_out_codes = expr(
        "if(array_contains(items, code), array(code), array_except(items, antecedent))"
    )
    candidates = (
        encoded.name(matches.withColumn("item", col("code")), "item")
        .withColumn("hidden", explode(held_out_codes))
        .groupBy(*BASKET_KEY, "hidden", "code", "item")
        .agg(F.max("confidence").alias("confidence"))
    )
    trial_window = Window.partitionBy(*BASKET_KEY, "hidden").orderBy(
        desc("confidence"), "item"
    )
    return (
        candidates.withColumn("place", row_number().over(trial_window))
        .groupBy(*BASKET_KEY, "hidden")
        .agg(expr("min(if(code = hidden, place, null)) as rank"))
    )


def _best_seller_outcomes(
    encoded: EncodedBaskets, training: DataFrame, test: DataFrame
) -> DataFrame:
    """Return trial outcomes like ``_rule_outcomes`` for the best-seller baseline.

    A held-out product's rank is its sales rank minus the number of products that remain in the
    basket and rank above it.
    """
    sales = training.select(explode("items").alias("code")).groupBy("code").count()
    named_sales = encoded.name(sales.withColumn("item", col("code")), "item")
    sales_ranking = materialize(
        with_row_number(named_sales, [desc("count"), "item"], "place").drop("item")
    )
    held_out = test.select(*BASKET_KEY, explode("items").alias("code"))
    basket_window = Window.partitionBy(*BASKET_KEY)
    sales_rank = col("place")
    outcomes = lookup(held_out, sales_ranking, ["code"], "left").select(
        (
            sales_rank
            - row_number().over(basket_window.orderBy(sales_rank.asc_nulls_last()))
            + 1
        ).alias("rank"),
        (
            count(sales_rank).over(basket_window) - sales_rank.isNotNull().cast("int")
        ).alias("shown"),
    )
    return outcomes.filter(col("shown") < sales_ranking.count())
