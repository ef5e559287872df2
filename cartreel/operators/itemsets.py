"""Frequent itemset mining over shopping baskets.

The search state is a set of *projections*: rows of a frequent ``prefix`` and the ``tail`` of later
items in a basket that may still extend it. Once every prefix's rows fit in a task, each task mines
its prefixes locally, as in parallel FP-Growth (Li et al., 2008). Until then, prefixes are extended
by ordinary aggregation. This avoids the skew of MLlib's FP-Growth, which would send all baskets
containing a best seller to one task. Each extension prunes the tails and merges duplicate rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from cartreel.functions.numbers import as_fraction, ratio_at_least
from cartreel.functions.parsing import evaluate_once
from cartreel.kernels.counting import mine_frequent_itemsets
from cartreel.operators.baskets import BASKET_KEY, EncodedBaskets
from cartreel.operators.joins import lookup
from cartreel.session import task_entries
from cartreel.sources.scratch import materialize

# Samples are sized so that an itemset at the support threshold is expected in this many sampled
# baskets. Half the threshold is then about 3.5 standard deviations.
_SAMPLE_MIN_COUNT = 48
_SAMPLE_RESOLUTION = 2**48

# A high estimate of the average number of purchase rows per basket.
_LARGE_BASKET_SIZE = 16


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for frequent itemsets and association rules. All are inclusive and exact."""

    min_support: float = 0.0003
    min_count: int = 5
    min_confidence: float = 0.0
    min_lift: float = 3.0

    def __post_init__(self) -> None:
        if not (0 <= self.min_support <= 1 and 0 <= self.min_confidence <= 1):
            raise ValueError("min_support and min_confidence must lie between 0 and 1")
        if self.min_count < 1 or self.min_lift < 0:
            raise ValueError("min_count must be at least 1 and min_lift at least 0")

    def needed(self, total: int) -> int:
        """Return the minimum support count of a frequent itemset among ``total`` baskets."""
        return max(self.min_count, math.ceil(as_fraction(self.min_support) * total))

    def is_frequent(self, count: Column, total: Column) -> Column:
        return (count >= self.min_count) & ratio_at_least(
            [count], [total], self.min_support
        )

    def is_strong(
        self,
        joint_count: Column,
        antecedent_count: Column,
        consequent_count: Column,
        total: Column,
    ) -> Column:
        """Return whether a rule with these counts meets the confidence and lift thresholds."""
        meets_confidence = ratio_at_least(
            [joint_count], [antecedent_count], self.min_confidence
        )
        return meets_confidence & ratio_at_least(
            [joint_count, total], [antecedent_count, consequent_count], self.min_lift
        )


def frequent_itemsets(
    baskets: DataFrame, thresholds: Thresholds = Thresholds(), by: Sequence[str] = ()
) -> DataFrame:
    """Return each frequent ``itemset`` with its ``baskets`` count and the ``total`` basket count.

    ``baskets`` must be materialized, with sorted and distinct ``items``. With ``by``, each group
    is mined against its own total, and all groups share the same passes.
    """
    group_cols = [*by, "total"]
    budget = task_entries(baskets.sparkSession)
    is_frequent = thresholds.is_frequent(col("baskets"), col("total"))
    support_count = F.sum("weight").alias("baskets")

    def select_itemsets(df: DataFrame, itemset_expr: str) -> DataFrame:
        return df.selectExpr(*by, f"{itemset_expr} as itemset", "baskets", "total")

    weighted_baskets = _with_total(baskets.selectExpr(*by, "items", "1L as weight"), by)
    exploded = weighted_baskets.selectExpr("*", "posexplode(items) as (position, item)")
    prefixes = _assign_prefix_ids(
        exploded.groupBy(*group_cols, "item")
        .agg(support_count, expr("sum(size(items) - position - 1) as load"))
        .filter(is_frequent)
        .withColumn("prefix", array("item"))
    )
    itemset_dfs = [select_itemsets(prefixes, "prefix")]
    exploded = lookup(
        exploded, prefixes.select(*by, "item"), [*by, "item"], "left_semi"
    )
    projections = _project_suffixes(exploded, group_cols, "array(item)")
    while not prefixes.filter(col("load") > budget).isEmpty():
        candidates = projections.withColumn("item", explode("tail")).groupBy(
            *group_cols, "prefix", "item"
        )
        frequent_extensions = materialize(
            candidates.agg(support_count).filter(is_frequent)
        )
        itemset_dfs.append(
            select_itemsets(frequent_extensions, "array_append(prefix, item)")
        )
        projections = materialize(
            _extend_prefixes(projections, frequent_extensions, by)
        )
        prefixes = _assign_prefix_ids(
            projections.groupBy(*by, "prefix").agg(expr("sum(size(tail)) as load"))
        )
    itemset_dfs.append(
        select_itemsets(
            _mine_suffixes(projections, prefixes, by, thresholds),
            "concat(prefix, tail)",
        )
    )
    return reduce(DataFrame.unionByName, itemset_dfs)


def _assign_prefix_ids(prefixes: DataFrame) -> DataFrame:
    """Materialize prefixes with a surrogate key, ``stem``, far cheaper to group by than arrays."""
    return materialize(prefixes.withColumn("stem", monotonically_increasing_id()))


def _with_total(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    if not by:
        return baskets.withColumn("total", lit(baskets.count()).cast("long"))
    return lookup(
        baskets, materialize(baskets.groupBy(*by).agg(F.count("*").alias("total"))), by
    )


def _project_suffixes(
    exploded: DataFrame, group_cols: Sequence[str], prefix_expr: str
) -> DataFrame:
    """For each item but the last in ``items``, return the prefix ending in it and its suffix."""
    return exploded.filter("position + 1 < size(items)").selectExpr(
        *group_cols,
        f"{prefix_expr} as prefix",
        "slice(items, position + 2, size(items)) as tail",
        "weight",
    )


def _extend_prefixes(
    projections: DataFrame, frequent_extensions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Extend every prefix by one item, pruning the items that are not frequent extensions."""
    join_keys = [*by, "prefix"]
    group_cols = [*by, "total"]
    extensions = frequent_extensions.groupBy(*join_keys).agg(
        collect_list("item").alias("extensions")
    )
    exploded = (
        lookup(
            projections.filter("size(tail) > 1"),
            extensions.filter("size(extensions) > 1"),
            join_keys,
        )
        .withColumn(
            "items", evaluate_once(sort_array(array_intersect("extensions", "tail")))
        )
        .selectExpr("*", "posexplode(items) as (position, item)")
    )
    extended = _project_suffixes(exploded, group_cols, "array_append(prefix, item)")
    return extended.groupBy(*group_cols, "prefix", "tail").agg(
        F.sum("weight").alias("weight")
    )


def _mine_suffixes(
    projections: DataFrame,
    prefixes: DataFrame,
    by: Sequence[str],
    thresholds: Thresholds,
) -> DataFrame:
    """Mine each frequent ``tail`` and its ``baskets`` count, with one kernel call per prefix."""

    def mine_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        prefix_id = table["stem"][0].as_py()
        total = table["total"][0].as_py()
        weights = table["weight"].to_numpy()
        for suffixes, counts in mine_frequent_itemsets(
            table["tail"], weights, thresholds.needed(total)
        ):
            constant_cols = {
                "stem": np.full(len(counts), prefix_id),
                "total": np.full(len(counts), total),
            }
            yield pa.record_batch({**constant_cols, "tail": suffixes, "weight": counts})

    prefixes = prefixes.select(*by, "prefix", "stem")
    keyed_suffixes = lookup(projections, prefixes, [*by, "prefix"]).select(
        "stem", "total", "tail", "weight"
    )
    mined = keyed_suffixes.groupBy("stem").applyInArrow(
        mine_prefix, keyed_suffixes.schema.simpleString()
    )
    return mined.join(prefixes, "stem").withColumnRenamed("weight", "baskets")


def mine_itemsets(
    purchases: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine raw purchases and materialize the frequent itemsets of product names."""
    return mine_named_itemsets(
        EncodedBaskets.of(purchases, thresholds.min_count), thresholds
    )


def mine_named_itemsets(
    encoded: EncodedBaskets,
    thresholds: Thresholds = Thresholds(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Mine encoded baskets and materialize the frequent itemsets, decoded to product names."""
    return materialize(
        encoded.name_sets(frequent_itemsets(encoded.baskets, thresholds, by), "itemset")
    )


def estimate_itemsets(
    purchases: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Approximate the frequent itemsets and their ``est_baskets`` from a sample of whole baskets.

    A few itemsets may be missed. The sample size depends on the support threshold, not the table
    size. Baskets are sampled by a hash of their key before any shuffle, so the result is
    deterministic.
    """

    def get_sampling_rate(total: float) -> float:
        return min(1.0, _SAMPLE_MIN_COUNT / thresholds.needed(round(total)))

    def is_sampled(rate: float) -> Column:
        hash_bucket = pmod(xxhash64(*BASKET_KEY), lit(_SAMPLE_RESOLUTION))
        return hash_bucket < rate * _SAMPLE_RESOLUTION

    # The rate depends on the basket count, which is estimated from an oversized pilot sample.
    pilot_rate = get_sampling_rate(purchases.count() / _LARGE_BASKET_SIZE)
    while True:
        encoded = EncodedBaskets.of(
            purchases, thresholds.min_count, is_sampled(pilot_rate)
        )
        rate = get_sampling_rate(encoded.baskets.count() / pilot_rate)
        if rate <= pilot_rate:
            break
        pilot_rate = min(1.0, 2 * rate)
    sample = replace(encoded, baskets=encoded.baskets.filter(is_sampled(rate)))
    scaled_thresholds = replace(
        thresholds, min_count=math.ceil(thresholds.min_count * rate)
    )
    estimated_count = (col("baskets") / rate).alias("est_baskets")
    return mine_named_itemsets(sample, scaled_thresholds).select(
        "itemset", estimated_count
    )


def count_itemsets(
    baskets: DataFrame, itemsets: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Return the count or total weight of ``baskets`` for each given ``itemset`` that occurs.

    An itemset is checked only against the baskets that contain its first two items.
    """
    itemset = col("itemset")
    candidates = materialize(
        itemsets.select("itemset")
        .distinct()
        .withColumns(
            {"first": itemset[0], "second": coalesce(get(itemset, 1), itemset[0])}
        )
    )
    prefix_index = candidates.groupBy("first").agg(
        collect_set("second").alias("seconds")
    )
    weight = lit(1) if weight is None else weight
    baskets_by_item = baskets.select(
        "items", weight.alias("weight"), explode("items").alias("first")
    )
    baskets_by_prefix = lookup(baskets_by_item, prefix_index, ["first"]).select(
        "items",
        "weight",
        "first",
        explode(array_intersect("seconds", "items")).alias("second"),
    )
    contains_itemset = forall(itemset, lambda item: array_contains("items", item))
    return (
        lookup(baskets_by_prefix, candidates, ["first", "second"])
        .filter((size(itemset) <= 2) | contains_itemset)
        .groupBy("itemset")
        .agg(F.sum("weight").alias("baskets"))
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the closed itemsets, flagging those with no frequent superset as ``maximal``.

    An itemset is closed if no superset has the same support. Support never increases as itemsets
    grow, so both checks only need the supersets with one more item.
    """
    max_superset_counts = (
        itemsets.select("itemset", "baskets", explode("itemset").alias("dropped"))
        .groupBy(array_remove("itemset", col("dropped")).alias("itemset"))
        .agg(F.max("baskets").alias("superset_baskets"))
    )
    return (
        itemsets.join(max_superset_counts, "itemset", "left")
        .filter(~col("superset_baskets").eqNullSafe(col("baskets")))
        .select("itemset", "baskets", col("superset_baskets").isNull().alias("maximal"))
    )
