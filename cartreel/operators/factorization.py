"""Weighted alternating least squares (ALS) for highly skewed data, fitting several models at once.

Users and items are each hash-partitioned into blocks, and the ratings are laid out once. A
half-step is then a single shuffle: every block solves for its ids and sends their vectors to the
blocks that need them.

A *heavy* id has too many ratings for one block. Its ratings stay in the blocks of the opposite
side, which send it partial normal equations (the hybrid cut of Chen et al., 2015). These are summed
by id in every half-step, so the model does not depend on how the ratings are partitioned.

The messages hold a copy of a vector for every block that needs it, so they are far larger than the
model. A job therefore runs only as many half-steps as fit in ``get_max_shuffle_bytes``, checkpoints
each vector once and frees the shuffle data. A half-step that exceeds the limit by itself solves its
blocks in *waves*. A block's vectors are stored with their routing information, so a wave shuffles
only its own messages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, when

from cartreel.kernels import factor_blocks
from cartreel.kernels.factor_blocks import (
    PACKET_DDL,
    FactorBlock,
    Packet,
    PacketType,
    packets_from_table,
    packets_to_table,
)
from cartreel.kernels.layout import from_matrix
from cartreel.kernels.objectives import VECTOR, Objective
from cartreel.operators.joins import lookup
from cartreel.operators.rating_model import ENTITY_KINDS
from cartreel.operators.tiles import repartition_evenly
from cartreel.session import get_parallelism, get_max_shuffle_bytes, task_entries
from cartreel.sources.scratch import (
    ReplaceableScratchTable,
    freeing_shuffles,
    materialize,
    new_scratch_path,
)

# Maps a range of destination block ids to the packets addressed to those blocks.
_MessageBuilder = Callable[[range], DataFrame]

_FITTED = "fit int, id bigint, weight double, bias double, factors array<double>"

# Maximum number of values a block receives per entry of the task budget.
_NUMBERS_PER_ENTRY = 8

# Small fits use about sqrt(work / _UNIT_OF_WORK) blocks, as shuffle size grows with block count.
_UNIT_OF_WORK = 1 << 20

# Maximum number of half-steps before the vectors are checkpointed to truncate their lineage.
_MOST_STEPS_PER_JOB = 20

# Minimum fan-in of the tree aggregation that sums a heavy id's moments.
_LEAST_FAN_IN = 256

# Number of packets per output batch when a block's ratings are laid out.
_PACKETS_PER_BATCH = 32


def factorize(
    ratings: DataFrame,
    size: int,
    objectives: Sequence[Objective],
    iterations: int,
    tolerance: float | None = None,
) -> list[DataFrame]:
    """Fit all objectives and return the materialized user and item factor tables.

    ``ratings`` has at most ``size`` rows, unique on the integer key ``user_id, item_id``, with a
    positive ``weight``, a ``value`` and a ``fold``. The outputs have the columns
    ``fit, id, weight, bias, factors``, where ``fit`` is the objective's index. Each objective has
    one row per id that it has ratings for, with their total weight.

    Items are solved last. If ``tolerance`` is set, rounds of ``iterations`` are repeated until
    another user half-step would reduce the loss by no more than that fraction.
    """
    spark = ratings.sparkSession
    output_path = new_scratch_path(ratings.sparkSession, "factors")
    if not size:
        return [materialize(spark.createDataFrame([], _FITTED)) for _ in ENTITY_KINDS]
    blocks = _RatingBlocks.of(ratings, size, objectives)
    results = blocks.iterate(
        blocks.start(), iterations, resumable=tolerance is not None
    )
    while tolerance is not None:
        if blocks.waves == 1:
            results = blocks.vectors.replace([results])
        build_messages = blocks.resume(results, report=False)
        current_loss = _compute_loss([results], "item")
        next_loss = _compute_loss(
            blocks.solved("user", build_messages, [PacketType.RESULT]), "user"
        )
        if not current_loss - next_loss > tolerance * current_loss:
            break
        results = blocks.iterate(build_messages, iterations, resumable=True)
    with freeing_shuffles(spark):
        blocks.fitted(results).write.partitionBy("side").parquet(output_path)
    for table in (blocks.arranged, blocks.vectors, blocks.relayed):
        table.clear()
    factor_dfs = (
        spark.read.schema(_FITTED).parquet(f"{output_path}/side={side}")
        for side in range(2)
    )
    return [df.filter("weight > 0") for df in factor_dfs]


@dataclass(frozen=True)
class _RatingBlocks:
    """Ratings split into ``count`` user blocks and as many item blocks, as ``stored`` packets."""

    stored: DataFrame
    count: int
    objectives: Sequence[Objective]
    has_heavy_ids: bool
    steps_per_job: int
    waves: int
    arranged: ReplaceableScratchTable
    vectors: ReplaceableScratchTable
    relayed: ReplaceableScratchTable

    @classmethod
    def of(
        cls, ratings: DataFrame, size: int, objectives: Sequence[Objective]
    ) -> _RatingBlocks:
        spark = ratings.sparkSession
        widths = [objective.width for objective in objectives]
        block_capacity = max(_NUMBERS_PER_ENTRY * task_entries(spark) // sum(widths), 2)
        min_blocks = min(
            get_parallelism(spark), math.isqrt(size * sum(widths) // _UNIT_OF_WORK) + 1
        )
        num_blocks = max(math.ceil(size / block_capacity), min_blocks)
        ratings, has_heavy_ids = _flag_heavy_keys(ratings, size, block_capacity // 2)

        def block_id_expr(kind: str) -> str:
            return f"int(pmod(xxhash64({kind}_id), {num_blocks}))"

        # A block keeps all ratings of its non-heavy ids, plus those where both ids are heavy.
        stack_args = ", ".join(
            f"{side}, {block_id_expr(kind)}, bigint({kind}_id), {block_id_expr(other)}, bigint({other}_id), "
            f"{other}_heavy and not {kind}_heavy, {other}_heavy or not {kind}_heavy"
            for side, (kind, other) in enumerate([ENTITY_KINDS, ENTITY_KINDS[::-1]])
        )
        assigned_ratings = ratings.selectExpr(
            f"stack(2, {stack_args}) as (side, block, id, other_block, other, guest, kept)",
            *("weight", "value", "fold"),
        ).filter("kept")

        def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_ratings = pa.Table.from_batches(batches)
            for chunk in batched(
                factor_blocks.build_block_packets(block_ratings, max(widths)),
                _PACKETS_PER_BATCH,
            ):
                packets = packets_to_table(chunk)
                sides = block_ratings["side"][0].as_py() ^ (
                    packets["tag"].to_numpy() == PacketType.WANTS
                )
                yield from packets.append_column(
                    "side", pa.array(sides, pa.int32())
                ).to_batches()

        grouped = repartition_evenly(assigned_ratings, "block", num_blocks).groupBy(
            "block", "side"
        )
        tables = [
            ReplaceableScratchTable(spark, "cells"),
            ReplaceableScratchTable(spark),
            ReplaceableScratchTable(spark),
        ]
        stored = tables[0].replace(
            [grouped.applyInArrow(build_block, f"{PACKET_DDL}, side int")]
        )
        steps_per_job, num_waves = _plan_schedule(stored, size, widths)
        return cls(
            stored,
            num_blocks,
            objectives,
            has_heavy_ids,
            steps_per_job,
            min(num_waves, num_blocks),
            *tables,
        )

    def start(self) -> _MessageBuilder:
        """Return a message builder that sends the initial item vectors."""
        objectives = self.objectives

        def build_messages(dst_blocks: range) -> DataFrame:
            def initialize_block(stored: pa.Table) -> pa.Table:
                block = FactorBlock(stored, objectives)
                block.start()
                return packets_to_table(block.mail(dst_blocks))

            return self._sides["item"].applyInArrow(initialize_block, PACKET_DDL)

        return build_messages

    def resume(self, checkpoint: DataFrame, report: bool) -> _MessageBuilder:
        """Return a message builder for checkpointed outboxes; ``report`` includes their results."""
        objectives = self.objectives
        outboxes = checkpoint.filter(_has_tag(PacketType.OUTBOX))

        def build_messages(dst_blocks: range) -> DataFrame:
            def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for outbox in (
                    packet
                    for batch in batches
                    for packet in packets_from_table(batch)[PacketType.OUTBOX]
                ):
                    stored = factor_blocks.unpack_outbox(outbox)
                    block, packets = (
                        FactorBlock(stored, objectives),
                        packets_from_table(stored)[PacketType.RESULT],
                    )
                    block.restore(packets)
                    forwarded = (
                        packet
                        for packet in packets
                        if report and packet.block in dst_blocks
                    )
                    yield from packets_to_table(
                        chain(forwarded, block.mail(dst_blocks))
                    ).to_batches()

            return outboxes.mapInArrow(send, PACKET_DDL)

        return build_messages

    def iterate(
        self, build_messages: _MessageBuilder, iterations: int, resumable: bool = False
    ) -> DataFrame:
        """Run ALS iterations and return both sides' results, plus item outboxes if resumable."""
        steps = (ENTITY_KINDS * iterations)[:-1]
        for step_num, kind in enumerate(steps, 1):
            report = step_num == len(steps)
            if step_num % self.steps_per_job:
                output_types = [PacketType.RESULT] if report else []
                build_messages = partial(
                    self._step, kind, build_messages, range(self.count), output_types
                )
            else:
                outboxes = self.vectors.replace(
                    self.solved(kind, build_messages, [PacketType.OUTBOX])
                )
                build_messages = self.resume(outboxes, report)
        wave_results = self.solved(
            "item",
            build_messages,
            (
                [PacketType.RESULT, PacketType.OUTBOX]
                if resumable
                else [PacketType.RESULT]
            ),
        )
        return (
            next(wave_results)
            if self.waves == 1
            else self.vectors.replace(wave_results)
        )

    def solved(
        self,
        kind: str,
        build_messages: _MessageBuilder,
        output_types: Sequence[PacketType],
    ) -> Iterator[DataFrame]:
        """Yield the ``output_types`` packets of each wave of a half-step that sends no messages."""
        for bounds in pairwise(
            self.count * wave // self.waves for wave in range(self.waves + 1)
        ):
            yield self._step(
                kind, build_messages, range(*bounds), output_types, range(0)
            )

    def _step(
        self,
        kind: str,
        build_messages: _MessageBuilder,
        block_ids: range,
        output_types: Sequence[PacketType],
        dst_blocks: range,
    ) -> DataFrame:
        """Solve the blocks ``block_ids`` of one side. Item blocks forward any user results."""
        objectives = self.objectives
        side = ENTITY_KINDS.index(kind)

        def solve(stored: pa.Table, incoming: pa.Table) -> pa.Table:
            packets = packets_from_table(incoming)
            outgoing = packets[PacketType.RESULT] if kind == "item" else []
            if len(stored):
                block = FactorBlock(stored, objectives)
                block.solve(kind, packets)
                results = (
                    block.results(side) if PacketType.RESULT in output_types else ()
                )
                outbox = (
                    [block.outbox(side)] if PacketType.OUTBOX in output_types else ()
                )
                outgoing = chain(outgoing, block.mail(dst_blocks), results, outbox)
            return packets_to_table(outgoing)

        blocks = self._sides[kind]
        if len(block_ids) < self.count:
            blocks = self._by_block(
                self._side(kind).filter(
                    col("block").between(block_ids[0], block_ids[-1])
                )
            )
        grouped_messages = self._by_block(self._condensed(build_messages(block_ids)))
        return blocks.cogroup(grouped_messages).applyInArrow(solve, PACKET_DDL)

    def fitted(self, results: DataFrame) -> DataFrame:
        """Unpack result packets into factor rows, each with its ``side`` index."""
        objectives = self.objectives

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _, *column_spans = factor_blocks.spans(
                [len(objectives), *(o.width for o in objectives)]
            )
            for result in (
                packet
                for batch in batches
                for packet in packets_from_table(batch)[PacketType.RESULT]
            ):
                for fit_idx, objective in enumerate(objectives):
                    biases, factors = objective.finish(
                        result.payload[:, column_spans[fit_idx]]
                    )
                    yield pa.record_batch(
                        {
                            "fit": np.full(len(biases), fit_idx, np.int32),
                            "id": result.ids,
                            "weight": result.payload[:, fit_idx],
                            "bias": biases,
                            "factors": from_matrix(factors),
                            "side": np.full(len(biases), result.peer, np.int32),
                        }
                    )

        # Start a new stage; sharing the last half-step's would take a second Python worker per core.
        repartitioned = repartition_evenly(
            results.filter(_has_tag(PacketType.RESULT)), "block", self.count
        )
        return repartitioned.mapInArrow(unpack, f"{_FITTED}, side int")

    def _side(self, kind: str) -> DataFrame:
        return self.stored.filter(col("side") == ENTITY_KINDS.index(kind)).drop("side")

    def _by_block(self, packets: DataFrame) -> GroupedData:
        return repartition_evenly(packets, "block", self.count).groupBy("block")

    @cached_property
    def _sides(self) -> dict[str, GroupedData]:
        """Each side grouped by block. Half-steps reuse these exchanges, so each runs once a job."""
        return {kind: self._by_block(self._side(kind)) for kind in ENTITY_KINDS}

    def _condensed(self, messages: DataFrame) -> DataFrame:
        """Tree-aggregate moments if a heavy id's senders could exceed its block's fan-in limit."""
        size = sum((VECTOR + objective.width) ** 2 for objective in self.objectives)
        fan_in = max(
            _NUMBERS_PER_ENTRY * task_entries(messages.sparkSession) // size,
            _LEAST_FAN_IN,
        )

        def sum_moments(incoming: pa.Table) -> pa.Table:
            packets = packets_from_table(incoming)[PacketType.MOMENTS]
            return packets_to_table(
                [
                    Packet(
                        *packets[0][:3], *factor_blocks.sum_moments_by_id(packets, size)
                    )
                ]
            )

        num_senders = self.count if self.has_heavy_ids else 0
        if num_senders <= fan_in:
            return messages
        messages = self.relayed.replace([messages])
        moments = messages.filter(_has_tag(PacketType.MOMENTS))
        while num_senders > fan_in:
            rekeyed = moments.withColumn("peer", expr(f"int(peer div {fan_in})"))
            moments = rekeyed.groupBy("block", "peer").applyInArrow(
                sum_moments, PACKET_DDL
            )
            num_senders = math.ceil(num_senders / fan_in)
        return messages.filter(~_has_tag(PacketType.MOMENTS)).union(moments)


def _flag_heavy_keys(
    ratings: DataFrame, size: int, threshold: int
) -> tuple[DataFrame, bool]:
    """Flag ids with over ``threshold`` ratings as ``KIND_heavy``, and return whether any exist."""
    heavy_keys = None
    if size > threshold:
        keys = ratings.selectExpr(
            "stack(2, 0, bigint(user_id), 1, bigint(item_id)) as (side, id)"
        )
        heavy_keys = materialize(
            keys.groupBy("side", "id").count().filter(col("count") > threshold)
        )
    if heavy_keys is None or heavy_keys.isEmpty():
        return (
            ratings.withColumns({f"{kind}_heavy": lit(False) for kind in ENTITY_KINDS}),
            False,
        )
    for side, kind in enumerate(ENTITY_KINDS):
        heavy_flags = heavy_keys.filter(col("side") == side).selectExpr(
            f"id {kind}_id", f"true {kind}_heavy"
        )
        ratings = lookup(ratings, heavy_flags, [f"{kind}_id"], "left").fillna(
            {f"{kind}_heavy": False}
        )
    return ratings, True


def _plan_schedule(
    stored: DataFrame, size: int, widths: Sequence[int]
) -> tuple[int, int]:
    """Return the half-steps per job and waves per half-step that fit the shuffle size limit."""
    max_bytes = get_max_shuffle_bytes(stored.sparkSession)
    step_bytes = 8 * size * sum(widths)
    if step_bytes * _MOST_STEPS_PER_JOB > max_bytes:
        moments_size = sum((VECTOR + width) ** 2 for width in widths)
        values_per_id = (
            when(_has_tag(PacketType.WANTS), sum(widths))
            .when(_has_tag(PacketType.GUESTS), moments_size)
            .otherwise(0)
        )
        # An id has the same byte width as each value sent for it.
        bytes_sent = F.sum(length("ids").cast("long") * values_per_id).alias("bytes")
        step_bytes = (
            stored.groupBy("side").agg(bytes_sent).agg(F.max("bytes")).first()[0] or 1
        )
    return min(max(max_bytes // step_bytes, 1), _MOST_STEPS_PER_JOB), math.ceil(
        step_bytes / max_bytes
    )


def _has_tag(tag: PacketType) -> Column:
    return col("tag") == int(tag)


def _compute_loss(results: Iterable[DataFrame], kind: str) -> float:
    """Sum the loss recorded in ``results`` when the ``kind`` side was solved."""
    side_results = (
        df.filter(col("peer") == ENTITY_KINDS.index(kind)) for df in results
    )
    return sum(
        materialize(df.agg(F.sum("loss").alias("loss"))).first()[0] or 0.0
        for df in side_results
    )
