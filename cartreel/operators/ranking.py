"""Top-k selection, global row numbering and running aggregates without a single-partition sort."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cartreel.functions.arrays import literal_at
from cartreel.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so even a very large group shuffles at most
    ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, k: int = 1
) -> DataFrame:
    """Return the first ``k`` rows of each group, like ``top_k`` but without the rank column."""
    return top_k(df, group_by, order_by, k, "_rank").drop("_rank")


def preview(df: DataFrame, sort_keys: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows by ascending ``sort_keys``, with a leading 1-based ``rank``."""
    entry = struct(struct(*sort_keys).alias("key"), struct(*df.columns).alias("row"))
    return (
        df.orderBy(*sort_keys)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries.row").alias("position", "row"))
        .select((col("position") + 1).alias("rank"), "row.*")
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: SortOrder, weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``weight`` over all preceding rows in a total order.

    Range partitions are summed separately; only one total per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset = literal_at(offsets, col("_range"))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col, offset + F.sum(weight).over(window) - weight
    ).drop("_range")


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a global 1-based row number in a total order."""
    return with_exclusive_prefix_sum(df, order_by, lit(1), output_col).withColumn(
        output_col, col(output_col) + 1
    )


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value_col`` per group. Requires non-null keys and a total order."""
    return _running_aggregate(
        df,
        group_by,
        order_by,
        F.sum,
        lambda a, b: zeroifnull(a) + b,
        value_col,
        output_col,
    )


def running_min(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running min of ``value_col`` per group. Requires non-null keys and a total order."""
    return _running_aggregate(
        df, group_by, order_by, F.min, least, value_col, output_col
    )


def _running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Compute a running aggregate per range partition, combined with that of earlier partitions."""
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_by, "_range"]
    start = Window.unboundedPreceding
    preceding_window = (
        Window.partitionBy(*group_by).orderBy("_range").rowsBetween(start, -1)
    )
    range_aggs = partitioned.groupBy(*range_keys).agg(
        aggregate(value_col).alias("_whole")
    )
    preceding_aggs = range_aggs.select(
        *range_keys, aggregate("_whole").over(preceding_window).alias("_carried")
    )
    local_agg = aggregate(value_col).over(
        Window.partitionBy(*range_keys).orderBy(*order_by).rowsBetween(start, 0)
    )
    joined = partitioned.join(preceding_aggs, range_keys).withColumn(
        output_col, combine(col("_carried"), local_agg)
    )
    return joined.select(*df.columns, output_col)
