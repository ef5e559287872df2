"""Blocked matrix multiplication: each task scores one query shard against one target block.

Only vectors are shuffled, never vector pairs. Task input size is bounded regardless of the data
distribution, and each task emits only the few scores that its kernel retains.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cartreel.functions.arrays import literal_at
from cartreel.kernels.postings import ThresholdFn, Scores
from cartreel.session import get_parallelism, task_entries

Kernel = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]

# Maximum tasks per core. Above this limit, each task processes several tiles sequentially.
_TASKS_PER_CORE = 16


class Tile(NamedTuple):
    """Sparse queries and targets, with a function that yields their pairwise scores in batches.

    ``scores`` takes a callback that raises the score thresholds based on partial results, and may
    omit scores below those thresholds.
    """

    queries: pa.Table
    targets: pa.Table
    scores: Callable[[ThresholdFn], Iterator[Scores]]


TileKernel = Callable[[Tile], Iterator[pa.Table]]


def count_entries(rows: DataFrame, array: str) -> int:
    """Return the total number of elements in an array column, used to size tiles."""
    return rows.agg(F.sum(size(array))).first()[0] or 0


def tile_count(spark: SparkSession, num_entries: int) -> int:
    """Return the number of tiles needed to hold ``num_entries`` and keep every core busy."""
    return max(get_parallelism(spark), math.ceil(num_entries / task_entries(spark)))


def repartition_evenly(rows: DataFrame, id_col: str, num_ids: int) -> DataFrame:
    """Repartition by an ``int`` column of work unit ids in ``range(num_ids)``.

    Hash partitioning would assign several units to some tasks and none to others, and adaptive
    query execution would coalesce units that are small in bytes but expensive to compute.
    """
    return rows.repartitionById(
        min(num_ids, _TASKS_PER_CORE * get_parallelism(rows.sparkSession)), id_col
    )


def apply_per_tile(
    rows: DataFrame,
    num_tiles: int,
    func: Callable[[pa.Table], Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each zero-based ``tile`` group, distributing tiles evenly across tasks."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(pa.Table.from_batches(batches).combine_chunks()):
            yield from result.to_batches()

    # Spark takes quadratic time to convert consecutive null arrays to Arrow, so use empty arrays.
    array_cols = [
        name for name, data_type in rows.dtypes if data_type.startswith("array")
    ]
    filled = rows.withColumns({name: coalesce(name, F.array()) for name in array_cols})
    partitioned = repartition_evenly(
        filled.withColumn("tile", col("tile").cast("int")), "tile", num_tiles
    )
    return partitioned.groupBy("tile").applyInArrow(process_tile, schema)


def score_tiles(
    queries: DataFrame,
    targets: DataFrame,
    block_loads: Sequence[int],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run ``kernel(queries, targets)`` on rows with the same ``block``.

    ``block_loads[b]`` is the number of query entries routed to block ``b``. Queries of a heavily
    loaded block are sharded by ``query_id``, and its targets are replicated to every shard.
    """
    spark = queries.sparkSession
    tile_load = max(
        1,
        min(task_entries(spark), math.ceil(sum(block_loads) / get_parallelism(spark))),
    )
    shard_counts = [max(1, math.ceil(load / tile_load)) for load in block_loads]
    num_shards = literal_at(shard_counts, col("block"))
    first_tile = literal_at(accumulate(shard_counts, initial=0), col("block"))

    def score_tile(tile: pa.Table) -> Iterator[pa.Table]:
        sides = tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
        if all(len(side) for side in sides):
            yield from kernel(*sides)

    queries = queries.withColumn(
        "tile", first_tile + pmod(xxhash64("query_id"), num_shards)
    )
    targets = targets.withColumn(
        "tile", explode(sequence(first_tile, first_tile + num_shards - 1))
    )
    combined = queries.withColumn("is_query", lit(True)).unionByName(
        targets.withColumn("is_query", lit(False)), allowMissingColumns=True
    )
    return apply_per_tile(combined, sum(shard_counts), score_tile, schema)
