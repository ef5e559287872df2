"""Streaming jobs that compute top products and association rules from purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, desc, weekday

from cartreel.operators.baskets import with_parsed_dates
from cartreel.operators.itemsets import Thresholds
from cartreel.operators.pairs import count_pairs, pair_rules
from cartreel.operators.ranking import top_k
from cartreel.operators.rules import METRIC_COLUMNS, RULE_KEY
from cartreel.plans.basket_store import BasketStore, build_partial_baskets
from cartreel.sources.scratch import materialize
from cartreel.sources.versions import (
    LayeredTable,
    MergeTable,
    VersionLog,
    month_partition,
)
from cartreel.streaming.batches import StreamJob


class WeeklyTopProductsJob(StreamJob):
    """Maintain the top ``k`` products by purchase count for each week.

    Spark's state store holds a count per week and product. Counts only increase, so a week's new
    top ``k`` can be computed from its stored top ``k`` and the products updated in this batch.
    """

    table = "purchases"

    def __init__(self, spark: SparkSession, folder: str, k: int = 10) -> None:
        super().__init__(spark, folder)
        self.k = k
        schema = "week_start date, rank int, item string, purchase_rows bigint"
        merge_key = ["week_start"]
        partition = month_partition("week_start")
        self.leaders = MergeTable(
            spark, f"{folder}/leaders", schema, merge_key, partition, self._leading
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        purchases = with_parsed_dates(stream).dropna(subset=["purchase_date", "item"])
        week_start = date_sub("purchase_date", weekday("purchase_date")).alias(
            "week_start"
        )
        return purchases.groupBy(week_start, "item").agg(
            count("*").alias("purchase_rows")
        )

    def process(self, batch: DataFrame, label: str) -> None:
        self.leaders.merge(label, materialize(self._leading(batch), self.spark))

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _leading(self, counts: DataFrame) -> DataFrame:
        latest_counts = counts.groupBy("week_start", "item").agg(
            F.max("purchase_rows").alias("purchase_rows")
        )
        return top_k(
            latest_counts, ["week_start"], [desc("purchase_rows"), "item"], self.k
        )


class PairRulesJob(StreamJob):
    """Maintain pairwise association rules when a basket can span several micro-batches.

    Each batch is compared with the stored baskets in the months it covers, and only changed
    baskets are counted. The job writes just the pair count deltas and the rules. Both are
    committed before the baskets are merged, which makes replays idempotent: a replayed batch
    finds either its counts already committed or its baskets not yet merged.
    """

    table = "purchases"

    def __init__(
        self, spark: SparkSession, folder: str, thresholds: Thresholds = Thresholds()
    ):
        super().__init__(spark, folder)
        self.thresholds = thresholds
        self.baskets = BasketStore(spark, f"{folder}/baskets")
        self.states = VersionLog(spark, f"{folder}/states")
        schema = "left string, right string, together bigint"
        self.counts = LayeredTable(
            spark, f"{folder}/counts", schema, ["left", "right"], _sum_pair_counts
        )

    def process(self, batch: DataFrame, label: str) -> None:
        partial_baskets = materialize(build_partial_baskets(batch), self.spark)
        if label not in self.states:
            self._publish(materialize(self.baskets.effect_of(partial_baskets)), label)
        self.baskets.merge(label, partial_baskets)

    def result(self) -> DataFrame:
        metric_fields = ", ".join(f"{name} double" for name in METRIC_COLUMNS)
        schema = (
            f"antecedent string, consequent string, baskets bigint, {metric_fields}"
        )
        return self.spark.read.schema(schema).parquet(*self.states.folders()[-1:])

    def _publish(self, basket_deltas: DataFrame, label: str) -> None:
        added_pairs = count_pairs(basket_deltas.filter("weight > 0"), "items", "items")
        removed_pairs = count_pairs(
            basket_deltas.filter("weight < 0"), "items", "items"
        )
        pair_deltas = added_pairs.unionByName(
            removed_pairs.withColumn("together", -col("together"))
        )
        self.counts.merge(label, _sum_pair_counts(pair_deltas))

        num_new_baskets = basket_deltas.agg(F.sum("weight")).first()[0] or 0
        total_baskets = self.states.latest_notes().get("total", 0) + num_new_baskets
        counts = self.counts.read()
        is_self_pair = col("left") == col("right")
        item_counts = materialize(
            counts.filter(is_self_pair).selectExpr(
                "left as item", "together as baskets"
            )
        )
        with self.states.write(label) as pending_version:
            rules = pair_rules(
                counts.filter(~is_self_pair),
                item_counts,
                item_counts,
                total_baskets,
                self.thresholds,
            )
            rules.select(*RULE_KEY, "baskets", *METRIC_COLUMNS).write.parquet(
                pending_version.path
            )
            pending_version.notes = {"total": total_baskets}


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("left", "right").agg(F.sum("together").alias("together"))
    return totals.filter("together != 0")
