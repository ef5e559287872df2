"""Bin-pack indivisible groups of rows into a small number of fixed-capacity shards.

Spark aggregates the group sizes and ranks the groups by decreasing size. The packing itself needs
only a histogram of group sizes, which is small: ``n`` distinct sizes add up to at least
``n * (n - 1) / 2`` bytes, so 100 TB has under 15 million, regardless of the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from cartreel.llm.bin_packing import (
    best_fit_decreasing,
    rebalance_bins,
    find_min_capacity,
)
from cartreel.llm.corpus import Batches
from cartreel.operators.joins import lookup
from cartreel.operators.ranking import with_row_number
from cartreel.sources.scratch import materialize


def assign_shard_ids(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    group: Column | None = None,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id, size, shard, slot`` for every row, plus the named ``keep`` expressions.

    Pass either ``capacity`` in bytes, to use as few shards as best-fit decreasing finds, or a
    number of ``shards``, which are packed at the minimum capacity they need and then rebalanced to
    within the size of the largest group. Rows with the same ``group`` (by default, identical text)
    share a shard, and a group larger than the capacity gets its own. A shard is empty only if there
    are fewer groups than shards.

    A row's size is the UTF-8 byte length of its text plus one; null text is treated as empty.
    ``slot`` is the zero-based position within the shard, ordered by ``doc_id`` with nulls last, and
    duplicate rows each get their own. Groups of equal size are assigned in key order. Empty input
    gives empty output, and other columns are ignored.
    """
    rows_df = materialize(
        docs.select(
            "doc_id",
            _doc_size_bytes().alias("size"),
            _group_key(group).alias("_group"),
            monotonically_increasing_id().alias("_row"),
            *keep,
        )
    )
    groups_df = materialize(rows_df.groupBy("_group").agg(F.sum("size").alias("bytes")))
    assigned_df = lookup(
        rows_df, _assign_groups_to_shards(groups_df, shards, capacity), ["_group"]
    )
    sort_cols = ["shard", col("doc_id").asc_nulls_last(), "_group", "_row"]
    numbered_df = with_row_number(assigned_df, sort_cols, "_position")
    shard_starts_df = numbered_df.groupBy("shard").agg(
        F.min("_position").alias("_first")
    )
    slot = (col("_position") - col("_first")).alias("slot")
    joined_df = lookup(numbered_df, materialize(shard_starts_df), ["shard"])
    return joined_df.select("doc_id", "size", "shard", slot, *rows_df.columns[4:])


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int | None = None,
    capacity: int | None = None,
    group: Column | None = None,
) -> None:
    """Write full rows as Parquet, partitioned into ``shard=N`` as in ``assign_shard_ids``.

    An existing ``shard`` column is replaced.
    """
    group_key = _group_key(group).alias("_group")
    groups_df = materialize(
        docs.groupBy(group_key).agg(F.sum(_doc_size_bytes()).alias("bytes"))
    )
    rows_df = docs.select(group_key, struct("*").dropFields("shard").alias("row"))
    assigned_df = lookup(
        rows_df, _assign_groups_to_shards(groups_df, shards, capacity), ["_group"]
    ).hint("rebalance", "shard")
    assigned_df.select("row.*", "shard").write.partitionBy("shard").parquet(output_dir)


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _doc_size_bytes() -> Column:
    return octet_length(_text()).cast("long") + 1


def _group_key(group: Column | None) -> Column:
    """Return the group wrapped in a struct, which makes it a null-safe join key."""
    return struct(
        (unhex(sha2(_text(), 256)) if group is None else group).alias("value")
    )


def _assign_groups_to_shards(
    groups_df: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    """Return ``_group, shard`` for a materialized DataFrame of ``_group, bytes``."""
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity"
        )
    size_counts = (
        groups_df.groupBy("bytes").count().toArrow().sort_by([("bytes", "descending")])
    )
    histogram = list(
        zip(size_counts["bytes"].to_pylist(), size_counts["count"].to_pylist())
    )
    runs = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    if shards:
        runs = rebalance_bins(histogram, runs, shards)
    packing_plan = groups_df.sparkSession.sparkContext.broadcast(
        (
            np.cumsum([run.items for run in runs]),
            np.array([run.bin for run in runs], np.int32),
        )
    )

    def apply_packing_plan(batches: Batches) -> Batches:
        last_ranks, bins = packing_plan.value
        for batch in batches:
            shard_ids = bins[np.searchsorted(last_ranks, batch["turn"].to_numpy())]
            yield pa.record_batch({"_group": batch["_group"], "shard": shard_ids})

    ranked_df = with_row_number(groups_df, [desc("bytes"), "_group"], "turn")
    schema = groups_df.select("_group", lit(0).alias("shard")).schema
    return materialize(ranked_df.mapInArrow(apply_packing_plan, schema))
