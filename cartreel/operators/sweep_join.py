"""Block nested-loop similarity join of sparse unit vectors.

With low score thresholds, nearly every term is in a prefix, so a join on term would shuffle each
vector about once per term. Here a vector is shuffled once per join side that it appears on. Targets
are indexed and written in blocks, which are assigned round-robin to groups called *lanes*. Each
task holds one query shard and streams the blocks of one lane, so its memory use is independent of
the catalog size, and the results from one block prune the search of the next.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from cartreel.kernels.layout import as_binary
from cartreel.kernels.sweeps import TargetBlock, QueryShard, from_bytes, to_bytes
from cartreel.operators.tiles import count_entries, repartition_evenly
from cartreel.session import get_parallelism, task_entries
from cartreel.sources.scratch import freeing_shuffles, new_scratch_path

SweepKernel = Callable[[QueryShard, Iterator[TargetBlock]], Iterator[pa.Table]]

# Spark copies a block several times before it reaches the kernel, so limit it to this fraction of
# the per-task budget.
_BLOCK_BUDGET_FRACTION = 1 / 2


@dataclass(frozen=True)
class TargetBlocks:
    """An index of target vectors, ``stored`` as ``count`` blocks with one file per block."""

    stored: DataFrame
    count: int

    @classmethod
    def of(cls, targets: DataFrame) -> TargetBlocks | None:
        """Index materialized vectors (see ``join_on_terms``); return None if they fit one task."""
        spark = targets.sparkSession
        n_entries = count_entries(targets, "weights")
        if n_entries <= task_entries(spark):
            return None
        n_lanes = _min_lane_count(spark)
        path = new_scratch_path(spark, "blocks")
        n_blocks = n_lanes * math.ceil(
            n_entries / (task_entries(spark) * _BLOCK_BUDGET_FRACTION * n_lanes)
        )
        blocks = _serialize_partitions(
            repartition_evenly(
                _assign_partition_ids(targets, n_blocks), "number", n_blocks
            ),
            TargetBlock,
        )
        with freeing_shuffles(spark):
            blocks.write.option("parquet.enable.dictionary", False).parquet(
                path, partitionBy="number"
            )
        return cls(spark.read.schema(blocks.schema).parquet(path), n_blocks)

    def sweep(
        self, queries: DataFrame, kernel: SweepKernel, schema: str, k: int = 0
    ) -> DataFrame:
        """Run ``kernel`` on each shard and lane, budgeting memory for ``k`` targets per query."""
        spark = queries.sparkSession
        n_entries = queries.agg(F.sum(size("weights") + k)).first()[0]
        tasks_needed = (n_entries or 1) / task_entries(spark)
        # With few queries, reading the blocks dominates the cost, so spread it across all cores.
        n_lanes = min(
            (
                get_parallelism(spark)
                if tasks_needed * get_parallelism(spark) < 1
                else _min_lane_count(spark)
            ),
            self.count,
        )
        concurrent_shards = max(get_parallelism(spark) // n_lanes, 1)
        n_shards = concurrent_shards * math.ceil(tasks_needed / concurrent_shards)
        shards = _serialize_partitions(
            _assign_partition_ids(queries, n_shards).repartitionById(
                n_shards, "number"
            ),
            QueryShard,
        )

        def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tiles = chain.from_iterable(zip(*batch.columns) for batch in batches)
            for _, shard_tiles in groupby(tiles, lambda tile: tile[0].as_py()):
                for result in kernel(*_deserialize_tiles(shard_tiles)):
                    yield from result.to_batches()

        def scan_lane(lane_id: int) -> DataFrame:
            blocks = self.stored.filter(col("number") % n_lanes == lane_id).selectExpr(
                "data block"
            )
            blocks = blocks.coalesce(1).withColumn(
                "place", monotonically_increasing_id()
            )
            tiles = blocks.crossJoin(shards.hint("shuffle_replicate_nl"))
            # Send the serialized shard to the kernel only once, with the first block.
            shard = when(col("place") == 0, col("data")).alias("data")
            return tiles.select("number", shard, "block").mapInArrow(run_kernel, schema)

        return reduce(DataFrame.union, map(scan_lane, range(n_lanes)))


def _min_lane_count(spark: SparkSession) -> int:
    """Scale the lane count with the cluster, not the catalog, since each lane runs every query."""
    return max(math.isqrt(get_parallelism(spark) // 2), 2)


def _assign_partition_ids(vectors: DataFrame, n_partitions: int) -> DataFrame:
    """Add each vector's hash partition id as ``number``, and hash terms as in ``prefix_join``."""
    partition_id = pmod(xxhash64("catalog_id"), lit(n_partitions)).cast("int")
    term_hashes = transform("terms", lambda term: xxhash64(term))
    return vectors.withColumns({"terms": term_hashes, "number": partition_id})


def _serialize_partitions(
    partitioned: DataFrame, payload_cls: type[QueryShard | TargetBlock]
) -> DataFrame:
    def serialize(partition: pa.Table) -> pa.Table:
        data = to_bytes(payload_cls.of(partition.drop_columns("number")))
        return pa.table({"number": partition["number"][:1], "data": as_binary(data)})

    return partitioned.groupBy("number").applyInArrow(
        serialize, "number int, data binary"
    )


def _deserialize_tiles(
    tiles: Iterator[tuple[pa.Scalar, ...]],
) -> tuple[QueryShard, Iterator[TargetBlock]]:
    """Return the tiles' shared query shard and a lazy iterator over their target blocks."""
    _, shard, first_block = next(tiles)
    blocks = chain([first_block], (block for *_, block in tiles))
    return from_bytes(QueryShard, shard.as_buffer()), (
        from_bytes(TargetBlock, b.as_buffer()) for b in blocks
    )
