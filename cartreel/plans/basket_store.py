"""A persistent basket table, updated incrementally with each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    count,
    flatten,
    sort_array,
)

from cartreel.operators.baskets import BASKET_KEY, filter_basket_lines
from cartreel.sources.versions import MergeTable, month_partition

BASKET_SCHEMA = (
    "member_id bigint, purchase_date date, items array<string>, purchase_rows bigint, "
    "last_received_at timestamp_ntz"
)


def build_partial_baskets(purchases: DataFrame) -> DataFrame:
    """Aggregate one load of purchases into partial baskets with ``BASKET_SCHEMA``."""
    return (
        filter_basket_lines(purchases)
        .groupBy(*BASKET_KEY)
        .agg(
            sort_array(collect_set("item")).alias("items"),
            count("*").alias("purchase_rows"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def _merge_partial_baskets(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy(*BASKET_KEY).agg(
        sort_array(array_distinct(flatten(collect_list("items")))).alias("items"),
        F.sum("purchase_rows").alias("purchase_rows"),
        F.max("last_received_at").alias("last_received_at"),
    )


class BasketStore(MergeTable):
    """Baskets partitioned by purchase month. Late rows merge into their purchase date's basket."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        month = month_partition("purchase_date")
        super().__init__(
            spark, path, BASKET_SCHEMA, BASKET_KEY, month, _merge_partial_baskets
        )

    def merge_load(self, load_id: str, purchases: DataFrame) -> bool:
        """Merge a load idempotently, skipping it if ``load_id`` has already been merged."""
        return self.merge(load_id, build_partial_baskets(purchases))

    def effect_of(self, pieces: DataFrame) -> DataFrame:
        """Return the deltas to basket counts from merging materialized partial baskets ``pieces``.

        Each changed basket emits its new ``items`` with ``weight`` 1 and, if it already exists, a
        retraction of its old ``items`` with ``weight`` -1.
        """
        existing = self.read(self.partitions_of(pieces)).selectExpr(
            *BASKET_KEY, "items as old"
        )
        return (
            pieces.join(existing, BASKET_KEY, "left")
            .selectExpr(
                "old", "coalesce(sort_array(array_union(old, items)), items) as new"
            )
            .filter("not old <=> new")
            .selectExpr("stack(2, new, 1, old, -1) as (items, weight)")
            .filter("items is not null")
        )
