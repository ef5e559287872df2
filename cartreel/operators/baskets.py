"""Build baskets: the set of products that one member bought on one date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.types import StringType

from cartreel.functions.parsing import evaluate_once, parse_date
from cartreel.operators.joins import lookup, repartition_if_small
from cartreel.sources.scratch import materialize

BASKET_KEY = ["member_id", "purchase_date"]


def with_parsed_dates(purchases: DataFrame) -> DataFrame:
    """Parse a string ``purchase_date`` column as a date. Unparseable values become null."""
    if not isinstance(purchases.schema["purchase_date"].dataType, StringType):
        return purchases
    if not purchases.isStreaming:
        purchases = repartition_if_small(purchases, *BASKET_KEY)
    return purchases.withColumn(
        "purchase_date", evaluate_once(parse_date(col("purchase_date")))
    )


def filter_basket_lines(purchases: DataFrame) -> DataFrame:
    """Keep the purchase rows with a non-null member, date and product."""
    return with_parsed_dates(purchases).filter(
        "member_id is not null and item is not null and purchase_date is not null"
    )


def build_baskets(purchases: DataFrame) -> DataFrame:
    """Return one row per member and date, with the sorted distinct product names in ``items``."""
    grouped = filter_basket_lines(purchases).groupBy(*BASKET_KEY)
    return grouped.agg(sort_array(collect_set("item")).alias("items"))


def build_first_baskets(purchases: DataFrame, k: int) -> DataFrame:
    """Return the first ``k`` baskets by member and date, without building all baskets."""
    first_members = (
        filter_basket_lines(purchases)
        .select("member_id")
        .distinct()
        .orderBy("member_id")
        .limit(k)
    )
    max_member_id = first_members.agg(F.max("member_id")).first()[0]
    candidate_baskets = build_baskets(
        purchases.filter(col("member_id") <= lit(max_member_id))
    )
    return candidate_baskets.orderBy(*BASKET_KEY).limit(k)


def basket_totals(purchases: DataFrame) -> DataFrame:
    """Return one row of summary counts. ``basket_groups`` includes groups with only null items."""
    per_item = purchases.groupBy("item").agg(count("*").alias("purchase_rows"))
    per_group = (
        with_parsed_dates(purchases)
        .dropna(subset=BASKET_KEY)
        .groupBy(*BASKET_KEY)
        .agg(count("item").alias("named"))
        .select("named")
    )
    return per_item.unionByName(per_group, allowMissingColumns=True).agg(
        coalesce(F.sum("purchase_rows"), lit(0)).alias("purchase_rows"),
        count("item").alias("products"),
        count("named").alias("basket_groups"),
        count_if(col("named") > 0).alias("baskets"),
    )


@dataclass(frozen=True)
class EncodedBaskets:
    """Materialized baskets whose ``items`` are integer codes assigned by ascending product frequency.

    Codes are several times cheaper to mine than names. The ordering puts the most frequent product
    last in every basket, so it is never the prefix of a large branch of the search tree.
    """

    baskets: DataFrame
    products: DataFrame

    @classmethod
    def of(
        cls, purchases: DataFrame, min_count: int = 1, condition: Column | None = None
    ) -> EncodedBaskets:
        """Encode all baskets, or only those whose member and date satisfy ``condition``.

        Products sold fewer than ``min_count`` times are excluded from ``items``.
        """
        products = materialize(
            purchases.filter(col("item").isNotNull())
            .groupBy("item")
            .agg(count("*").alias("purchase_rows"))
            .orderBy("purchase_rows", "item")
            .withColumn("code", monotonically_increasing_id())
        )
        codes = products.filter(col("purchase_rows") >= min_count).select(
            "item", "code"
        )
        lines = filter_basket_lines(purchases).select(*BASKET_KEY, "item")
        lines = lookup(
            lines if condition is None else lines.filter(condition),
            codes,
            ["item"],
            "left",
        )
        baskets = lines.groupBy(*BASKET_KEY).agg(
            sort_array(collect_set("code")).alias("items")
        )
        return cls(materialize(baskets), products)

    def name(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the code in each of ``columns`` with its product name."""
        for column in columns:
            names = self.products.select(
                col("code").alias(column), col("item").alias("_name")
            )
            df = (
                lookup(df, names, [column])
                .withColumn(column, col("_name"))
                .drop("_name")
            )
        return df

    def name_sets(self, df: DataFrame, column: str) -> DataFrame:
        """Replace a non-empty array of codes with the sorted array of names. Rows must be distinct."""
        exploded = self.name(df.withColumn("_member", explode(column)), "_member")
        decoded = exploded.groupBy(*df.columns).agg(
            collect_list("_member").alias("_names")
        )
        return decoded.withColumn(column, sort_array("_names")).drop("_names")
