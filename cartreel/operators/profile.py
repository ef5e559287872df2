"""Input data profiling: missing values, product frequencies and distinct buyer counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    substring,
    trunc,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from cartreel.functions.parsing import parse_date
from cartreel.operators.baskets import filter_basket_lines
from cartreel.operators.ranking import preview

# 2^13 registers: a sketch of at most 8 KB with a standard error of about 1.2%.
_SKETCH_PRECISION = 13


def null_profile(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column in a single scan."""

    def summarize_column(field: StructField) -> Column:
        column = col("`" + field.name.replace("`", "``") + "`")
        is_missing = column.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            is_missing |= isnan(column)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(is_missing).alias("n_missing"),
        )

    return (
        df.agg(array(*map(summarize_column, df.schema)).alias("columns"))
        .select(inline("columns"))
        .withColumn("has_missing", col("n_missing") > 0)
    )


def first_purchases(purchases: DataFrame, k: int = 5) -> DataFrame:
    """Return the first ``k`` raw rows in arrival order, with both raw and parsed dates."""
    renamed = purchases.withColumnRenamed("purchase_date", "date_text")
    sort_keys = ("received_at", "member_id", "date_text", "item")
    first_rows = preview(
        renamed, [expr for key in sort_keys for expr in (isnull(key), key)], k
    )
    parsed_date = parse_date(col("date_text")).alias("purchase_date")
    return first_rows.select(
        "rank", "member_id", "date_text", parsed_date, "item", "received_at"
    )


def distinct_items(purchases: DataFrame) -> DataFrame:
    """Return the distinct non-null product names, without normalization."""
    return purchases.select("item").dropna().distinct()


def item_frequency(purchases: DataFrame) -> DataFrame:
    """Count purchase rows, not baskets, per product."""
    valid_purchases = purchases.filter(col("item").isNotNull())
    return valid_purchases.groupBy("item").agg(count("*").alias("purchase_rows"))


def top_items(item_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` best sellers from the ``item_frequency`` output, breaking ties by name."""
    return preview(
        item_counts.select("item", "purchase_rows"), [-col("purchase_rows"), "item"], k
    )


def monthly_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the purchase row count and a HyperLogLog sketch of buyers per product and month."""
    return (
        filter_basket_lines(purchases)
        .groupBy("item", trunc("purchase_date", "month").alias("month"))
        .agg(
            count("*").alias("purchase_rows"),
            hll_sketch_agg("member_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )


def buyer_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate each product's distinct buyers per month and overall (period ``all``).

    Sketches are mergeable, so a month may span any number of input rows, such as one per load.
    """
    periods = array(substring(col("month").cast("string"), 1, 7), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("item", "period")
        .agg(
            F.sum("purchase_rows").alias("purchase_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )
