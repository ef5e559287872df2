"""Pairwise statistics and association rules for products, consecutive visits and liked films.

Pairs are never exploded into rows. Tasks multiply sparse binary matrices and shuffle only counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cartreel.functions.numbers import decimal_product
from cartreel.kernels.counting import count_cooccurrences
from cartreel.operators.baskets import EncodedBaskets
from cartreel.operators.itemsets import Thresholds
from cartreel.operators.joins import lookup, repartition_if_small
from cartreel.operators.ranking import with_row_number
from cartreel.operators.rules import filter_strong_rules
from cartreel.session import get_parallelism, task_entries
from cartreel.sources.scratch import materialize

# An item that would fill more than this fraction of a block is a hot key and gets its own block.
_HOT_KEY_FRACTION = 1 / 2


def count_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Count co-occurrences across two arrays of distinct values, as ``left, right, together``."""
    element_type = df.schema[left_col].dataType.elementType.simpleString()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_cooccurrences(pa.table(batch))

    return (
        df.select(col(left_col).alias("left"), col(right_col).alias("right"))
        .mapInArrow(
            count_partition,
            f"left {element_type}, right {element_type}, together bigint",
        )
        .groupBy("left", "right")
        .agg(F.sum("together").alias("together"))
    )


def count_items(df: DataFrame, column: str) -> DataFrame:
    """Count the rows containing each value in an array of distinct values, as ``item, baskets``."""
    items = df.select(explode(column).alias("item"))
    return items.groupBy("item").agg(count("*").alias("baskets"))


def count_pairs_in_large_groups(memberships: DataFrame, min_count: int) -> DataFrame:
    """Count pairs of distinct items that share at least ``min_count`` groups, in both orders.

    ``memberships`` is a materialized table of distinct ``group_id, item``; both may be skewed.
    """
    grouped = count_pairs_tiled(memberships, min_count).groupBy("left", "right")
    return grouped.agg(F.sum("together").alias("together")).filter(
        col("together") >= min_count
    )


def count_pairs_tiled(memberships: DataFrame, min_count: int) -> DataFrame:
    """Count co-occurrences tile by tile, as ``left, right, together``.

    Returns complete counts of at least ``min_count``, and partial counts for pairs of hot items.

    Items are hashed into blocks. Each tile covers two blocks and holds the slices of the groups
    that span both, so a large group is split across all tiles. A hot item gets its own block. Its
    tile with a regular block has no more groups than that block, so it needs no splitting. Only a
    tile of two hot items is sharded by group, with each shard counting that single pair.
    """
    spark = memberships.sparkSession
    entries_per_task = task_entries(spark)
    num_blocks = max(
        math.isqrt(2 * get_parallelism(spark)),
        math.ceil(memberships.count() / entries_per_task),
    )
    hot_items = materialize(
        memberships.groupBy("item")
        .agg(count("*").alias("load"))
        .filter(col("load") > entries_per_task * _HOT_KEY_FRACTION)
        .withColumn("block", num_blocks + monotonically_increasing_id())
    )
    item_block = coalesce("block", pmod(xxhash64("item"), lit(num_blocks))).alias(
        "block"
    )
    num_splits = coalesce(ceil(col("load") / entries_per_task), lit(1)).alias("ways")
    grouped = lookup(memberships, hot_items, ["item"], "left").groupBy(
        "group_id", item_block, num_splits
    )
    group_slices = materialize(grouped.agg(collect_list("item").alias("items")))
    block_entry = struct(col("block").alias("other"), col("ways").alias("other_ways"))
    group_blocks = group_slices.groupBy("group_id").agg(
        collect_list(block_entry).alias("spans")
    )

    block = col("block")
    other_block = col("other")
    num_shards = least("ways", "other_ways")
    tile_keys = ["low", "high", "shard"]

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        low, high, tile_min_count = (
            table[name][0].as_py() for name in ("low", "high", "floor")
        )
        for counts in count_cooccurrences(table, tile_min_count):
            yield counts
            if low != high:
                yield counts.select([1, 0, 2]).rename_columns(counts.column_names)

    element_type = memberships.schema["item"].dataType.simpleString()
    return (
        lookup(group_slices, group_blocks, ["group_id"])
        .select("group_id", "block", "ways", "items", inline("spans"))
        .filter((block != other_block) | (size("items") > 1))
        .select(
            least(block, other_block).alias("low"),
            greatest(block, other_block).alias("high"),
            pmod(xxhash64("group_id"), num_shards).alias("shard"),
            when(num_shards == 1, min_count).otherwise(1).alias("floor"),
            "group_id",
            when(block <= other_block, col("items")).alias("left"),
            when(block >= other_block, col("items")).alias("right"),
        )
        .repartition(
            min(num_blocks * num_blocks, 16 * get_parallelism(spark)), *tile_keys
        )
        .groupBy(*tile_keys, "floor", "group_id")
        .agg(*(any_value(side, True).alias(side) for side in ("left", "right")))
        .groupBy(*tile_keys)
        .applyInArrow(
            count_tile, f"left {element_type}, right {element_type}, together bigint"
        )
        .filter(col("left") != col("right"))
    )


def pair_rules(
    pair_counts: DataFrame,
    left_counts: DataFrame,
    right_counts: DataFrame,
    num_baskets: int,
    thresholds: Thresholds,
) -> DataFrame:
    """Return strong one-to-one rules from pair counts and each side's materialized item counts."""
    rules = pair_counts.select(
        col("left").alias("antecedent"),
        col("right").alias("consequent"),
        col("together").alias("baskets"),
        lit(num_baskets).alias("total"),
    ).filter(col("baskets") >= thresholds.needed(num_baskets))
    for side, counts in (("antecedent", left_counts), ("consequent", right_counts)):
        side_counts = counts.select(
            col("item").alias(side), col("baskets").alias(f"{side}_baskets")
        )
        rules = lookup(rules, side_counts, [side])
    return filter_strong_rules(rules, thresholds)


def pair_statistics(
    encoded: EncodedBaskets, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute lift and chi-square for all pairs of frequent products, even if never bought together.

    There are at most (mean basket size / ``min_support``) frequent products regardless of the
    number of baskets, so the result does not grow with the data.
    """
    num_baskets = encoded.baskets.count()
    pair_counts = materialize(count_pairs(encoded.baskets, "items", "items"))
    frequent_items = pair_counts.filter(
        (col("left") == col("right"))
        & (col("together") >= thresholds.needed(num_baskets))
    ).selectExpr("left as code", "left as item", "together as own")
    products = materialize(
        with_row_number(encoded.name(frequent_items, "item"), ["item"], "place")
    )
    all_pairs = lookup(
        repartition_if_small(products.filter("place > 1"), "place").selectExpr(
            "code as right",
            "item as item_b",
            "own as b",
            "explode(sequence(1, place - 1)) as place",
        ),
        products.selectExpr("place", "code as left", "item as item_a", "own as a"),
        ["place"],
    )
    a = col("a")
    b = col("b")
    n = lit(num_baskets)
    observed = coalesce("together", lit(0))
    marginal_product = a.cast("double") * b
    deviation = (decimal_product(n, observed) - decimal_product(a, b)).cast("double")
    return all_pairs.join(pair_counts, ["left", "right"], "left").select(
        "item_a",
        "item_b",
        observed.alias("baskets"),
        (marginal_product / n).alias("expected"),
        (observed.cast("double") * n / marginal_product).alias("lift"),
        try_divide(
            deviation * deviation * n, marginal_product * (n - a) * (n - b)
        ).alias("chi_square"),
    )


def next_visit_rules(
    encoded: EncodedBaskets, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine rules from a product in one basket to a product in the same member's next basket.

    A member has at most one basket per calendar day, which bounds the window partition size.
    """
    next_items = lead("items").over(
        Window.partitionBy("member_id").orderBy("purchase_date")
    )
    visits = materialize(
        encoded.baskets.select("items", next_items.alias("next_items")).dropna()
    )
    rules = pair_rules(
        count_pairs(visits, "items", "next_items"),
        materialize(count_items(visits, "items")),
        materialize(count_items(visits, "next_items")),
        visits.count(),
        thresholds,
    )
    return encoded.name(rules, "antecedent", "consequent")


def co_liked_rules(
    likes: DataFrame, thresholds: Thresholds = Thresholds(min_support=0)
) -> DataFrame:
    """Mine rules between films, treating each user's distinct ``catalog_id`` values as a basket."""
    memberships = materialize(
        likes.selectExpr("user_id as group_id", "catalog_id as item")
    )
    num_users = memberships.select("group_id").distinct().count()
    min_count = thresholds.needed(num_users)
    item_counts = materialize(
        memberships.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )
    eligible = lookup(memberships, item_counts.select("item"), ["item"], "left_semi")
    pair_counts = materialize(count_pairs_in_large_groups(eligible, min_count))
    return pair_rules(pair_counts, item_counts, item_counts, num_users, thresholds)
