"""Incremental maintenance of exact frequent itemsets, usually without rescanning old baskets.

Exact counts are stored for frequent itemsets and for pre-large ones just below the threshold (Hong,
Wang and Tao, 2001), with an upper bound (``ceiling``) on the count of every other itemset. Each
load applies the deltas from its changed baskets to the stored counts and raises the bound. The
history is scanned only for untracked itemsets whose counts grow quickly, and is fully re-mined only
when the bound gets too high.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, when

from cartreel.operators.baskets import EncodedBaskets
from cartreel.operators.itemsets import (
    Thresholds,
    count_itemsets,
    frequent_itemsets,
    mine_named_itemsets,
)
from cartreel.plans.basket_store import BasketStore, build_partial_baskets
from cartreel.session import run_concurrently
from cartreel.sources.scratch import materialize, scratch_scope
from cartreel.sources.versions import VersionLog

# Itemsets are tracked once they reach this fraction of the support threshold.
_TRACKED_SUPPORT_RATIO = 2 / 3

_ITEMSET_SCHEMA = "itemset array<string>, baskets bigint"


class ItemsetTracker:
    """Maintain a ``baskets`` table and its versioned ``itemsets`` under one directory."""

    def __init__(
        self, spark: SparkSession, base_dir: str, thresholds: Thresholds = Thresholds()
    ):
        self.spark = spark
        self.thresholds = thresholds
        self.baskets = BasketStore(spark, f"{base_dir}/baskets")
        self.versions = VersionLog(spark, f"{base_dir}/itemsets")

    def frequent(self) -> DataFrame:
        """Return a snapshot of the current frequent itemsets, unaffected by later loads."""
        total = self.versions.latest_notes().get("total", 0)
        return self._watched().filter(col("baskets") >= self.thresholds.needed(total))

    def add_load(self, load_id: str, purchases: DataFrame) -> None:
        """Merge a load into the baskets and update the itemsets. Idempotent per ``load_id``."""
        if load_id in self.versions:
            return
        with scratch_scope(self.spark), self.versions.write(load_id) as staged:
            partial_baskets, update = build_partial_baskets(purchases), None
            # A crash between the two writes leaves the basket table ahead, forcing a full re-mine.
            if self.versions.latest_notes().get("loads") == len(self.baskets.versions):
                partial_baskets = materialize(partial_baskets)
                basket_deltas = materialize(self.baskets.effect_of(partial_baskets))
                self.baskets.merge(load_id, partial_baskets)
                update = self._adjusted(basket_deltas)
            else:
                self.baskets.merge(load_id, partial_baskets)
            itemsets, metadata = update or self._mined()
            itemsets.select("itemset", "baskets").write.parquet(staged.path)
            staged.notes = {
                **metadata,
                "loads": len(self.baskets.versions),
                "mined": update is None,
            }

    def _watched(self) -> DataFrame:
        return self.spark.read.schema(_ITEMSET_SCHEMA).parquet(
            *self.versions.folders()[-1:]
        )

    def _mined(self) -> tuple[DataFrame, dict]:
        baskets = self.baskets.read()
        total = baskets.count()
        tracking_threshold = math.ceil(
            self.thresholds.needed(total) * _TRACKED_SUPPORT_RATIO
        )
        min_count = max(self.thresholds.min_count, tracking_threshold)
        encoded = EncodedBaskets.of(
            baskets.withColumn("item", explode("items")), min_count
        )
        itemsets = mine_named_itemsets(
            encoded, Thresholds(min_support=0, min_count=min_count)
        )
        return itemsets, {"total": total, "ceiling": min_count - 1}

    def _adjusted(self, basket_deltas: DataFrame) -> tuple[DataFrame, dict] | None:
        """Return updated counts and metadata, or None if a frequent itemset could be missed."""
        metadata = self.versions.latest_notes()
        n_changed, n_added = basket_deltas.agg(
            count_if(col("weight") > 0), F.sum("weight")
        ).first()
        total = metadata["total"] + (n_added or 0)
        headroom = self.thresholds.needed(total) - metadata["ceiling"]
        if headroom < self.thresholds.min_count:
            return None
        min_increase = min(headroom, self.thresholds.needed(2 * n_changed))
        tracked = self._watched()

        def find_new_candidates() -> DataFrame:
            delta_thresholds = Thresholds(min_support=0, min_count=min_increase)
            mined = frequent_itemsets(
                basket_deltas.filter("weight > 0"), delta_thresholds
            )
            return materialize(
                mined.select("itemset").join(tracked, "itemset", "left_anti")
            )

        count_deltas, candidates = run_concurrently(
            self.spark,
            lambda: materialize(count_itemsets(basket_deltas, tracked, col("weight"))),
            find_new_candidates,
        )
        counts = tracked.unionByName(count_deltas)
        if not candidates.isEmpty():
            counts = counts.unionByName(count_itemsets(self.baskets.read(), candidates))
        itemsets = counts.groupBy("itemset").agg(F.sum("baskets").alias("baskets"))
        return itemsets, {
            "total": total,
            "ceiling": metadata["ceiling"] + min_increase - 1,
        }


def diff_itemsets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each itemset in either snapshot as ``entered``, ``left`` or ``stayed``."""
    joined = old.selectExpr("itemset", "baskets as old_baskets").join(
        new.selectExpr("itemset", "baskets as new_baskets"), "itemset", "full"
    )
    status = when(col("old_baskets").isNull(), "entered")
    status = status.when(col("new_baskets").isNull(), "left").otherwise("stayed")
    return joined.withColumn("status", status)
