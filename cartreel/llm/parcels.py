"""Block-based shuffle for records that are too small and numerous to be individual Spark rows.

A job with one record per word of a corpus would spend most of its time and disk on row overhead.
Instead, each task packs the records for one *bucket* into a compressed block, and Spark shuffles
the blocks. Callers must choose enough buckets for each one to fit in memory.

A task's buffer can only fill a limited number of blocks efficiently. With more than ``FAN_OUT``
buckets, each block covers a *span* of buckets, and every additional shuffle stage narrows the spans
by that factor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise, repeat
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartreel.kernels.layout import stable_argsort
from cartreel.llm.arrays import RaggedArray, run_offsets, splitmix64
from cartreel.llm.corpus import Batches
from cartreel.llm.planes import to_byte_planes, from_byte_planes

FAN_OUT = 512

_PARCELS = "bucket bigint, width bigint, planes binary, content binary"
_BUFFER_BYTES = 16 << 20

# Maximum number of tasks. With more buckets than this, a task processes several sequentially.
_MOST_TASKS = 1 << 17

# Minimum plane length at which a separate entropy table is worth its overhead.
_LONG_PLANE = 1024


class OutgoingRecords(NamedTuple):
    """A structured array of records, each with a target bucket and an optional text.

    Records with the same target bucket arrive contiguously and in their original order.
    """

    records: np.ndarray
    buckets: np.ndarray
    texts: RaggedArray | None = None


class BucketRecords(NamedTuple):
    """The records shuffled to one bucket, and the concatenated bytes of their texts."""

    bucket: int
    records: np.ndarray
    content: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.records.nbytes + self.content.nbytes


class PendingShuffle(NamedTuple):
    """Packed blocks that have not been shuffled yet, and the number of target buckets."""

    rows: DataFrame
    buckets: int

    def union(self, other: PendingShuffle) -> PendingShuffle:
        return self._replace(rows=self.rows.union(other.rows))


class _ShuffleBlock(NamedTuple):
    """A bucket or span index, the record size in bytes, and the compressed records and texts."""

    bucket: int
    width: int
    planes: bytes
    content: bytes


def assign_buckets(keys: np.ndarray, buckets: int | np.ndarray) -> np.ndarray:
    """Hash-partition integer keys evenly across ``buckets``."""
    return (splitmix64(keys) >> 1).astype(np.int64) % buckets


def passthrough_buckets(buckets: np.ndarray) -> np.ndarray:
    """Encode bucket ids so that the next ``reshuffle`` forwards their records unprocessed."""
    return ~buckets


def map_to_buckets(
    rows: DataFrame,
    map_fn: Callable[[Batches], Iterable[OutgoingRecords]],
    buckets: int,
) -> PendingShuffle:
    """Apply ``map_fn`` to each partition and pack the resulting records into shuffle blocks."""
    span = _spans(buckets)[0]
    blocks_df = rows.mapInArrow(
        lambda batches: _buffer_and_pack(map_fn(batches), span), _PARCELS
    )
    return PendingShuffle(blocks_df, buckets)


def reshuffle(
    pending: PendingShuffle,
    dtype: np.dtype,
    process_fn: Callable[[BucketRecords], Iterable[OutgoingRecords]],
    buckets: int,
    divisible: bool = False,
) -> PendingShuffle:
    """Shuffle the blocks, apply ``process_fn`` per bucket and pack its output for new ``buckets``.

    If ``divisible`` is set, a bucket may be processed in chunks, so Spark can split skewed buckets.
    """

    def process_partition(batches: Batches) -> Iterator[OutgoingRecords]:
        for bucket, blocks in _group_by_bucket(batches):
            if bucket < 0:
                for block in blocks:
                    passthrough = _open(block, np.dtype((np.void, block.width))).records
                    yield OutgoingRecords(
                        passthrough, np.full(len(passthrough), ~bucket)
                    )
            else:
                for chunk in _unpack(blocks, dtype, divisible):
                    yield from process_fn(chunk)

    return map_to_buckets(
        _shuffle_blocks(pending, divisible), process_partition, buckets
    )


def reduce_buckets(
    pending: PendingShuffle,
    dtype: np.dtype,
    reduce_fn: Callable[[BucketRecords], pa.RecordBatch],
    schema: str,
    combine: Callable[[BucketRecords], BucketRecords] | None = None,
) -> DataFrame:
    """Shuffle the blocks and return the rows that ``reduce_fn`` produces for each bucket.

    If many map tasks can emit the same record, pass ``combine`` to merge the duplicates. It is
    applied whenever a large bucket has doubled in size.
    """

    def reduce_partition(batches: Batches) -> Batches:
        for _, blocks in _group_by_bucket(batches):
            chunks = _unpack(blocks, dtype, divisible=combine is not None)
            yield reduce_fn(
                _combine_parts(chunks, combine) if combine else next(chunks)
            )

    return _shuffle_blocks(pending, divisible=False).mapInArrow(
        reduce_partition, schema
    )


def _spans(buckets: int) -> list[int]:
    """Return the number of buckets per block at each shuffle stage, ending with 1."""
    spans = [-(-buckets // FAN_OUT)]
    while spans[-1] > 1:
        spans.append(-(-spans[-1] // FAN_OUT))
    return spans


def _shuffle_blocks(pending: PendingShuffle, divisible: bool) -> DataFrame:
    """Partition and sort blocks by bucket, scaling the task count with the number of buckets."""
    blocks_df, bucket = pending.rows, col("bucket")
    for wide, narrow in pairwise(_spans(pending.buckets)):
        shuffled_df = blocks_df.hint("rebalance", bucket).sortWithinPartitions(bucket)
        blocks_df = shuffled_df.mapInArrow(
            partial(_repack_blocks, wide=wide, narrow=narrow), _PARCELS
        )
    if divisible:
        partitioned_df = blocks_df.hint("rebalance", bucket)
    elif pending.buckets > int(
        blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        partitioned_df = blocks_df.repartitionById(
            min(pending.buckets, _MOST_TASKS), bucket.cast("int")
        )
    else:
        partitioned_df = blocks_df.repartition(bucket)
    return partitioned_df.sortWithinPartitions(bucket)


def _group_by_bucket(batches: Batches) -> Iterator[tuple[int, Iterator[_ShuffleBlock]]]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    blocks = (_ShuffleBlock(*(value.as_py() for value in row)) for row in rows)
    return groupby(blocks, attrgetter("bucket"))


def _envelope_dtype(width: int) -> np.dtype:
    """Return the dtype that wraps a record with its delta-encoded bucket and its text length."""
    return np.dtype([("gap", "<u4"), ("length", "<u4"), ("record", (np.void, width))])


def _repack_blocks(batches: Batches, wide: int, narrow: int) -> Batches:
    """Repack blocks that span ``wide`` buckets into blocks that span ``narrow`` buckets."""

    def decode_block(block: _ShuffleBlock) -> OutgoingRecords:
        _, envelopes, content = _open(block, _envelope_dtype(block.width))
        buckets = block.bucket * wide + np.cumsum(envelopes["gap"], dtype=np.int64)
        texts = RaggedArray.from_lengths(content, envelopes["length"])
        return OutgoingRecords(
            np.ascontiguousarray(envelopes["record"]), buckets, texts
        )

    return _buffer_and_pack(
        (
            decode_block(block)
            for _, group in _group_by_bucket(batches)
            for block in group
        ),
        narrow,
    )


def _buffer_and_pack(outgoing: Iterable[OutgoingRecords], span: int) -> Batches:
    """Buffer records by dtype, packing each buffer into blocks when it fills or the input ends."""
    buffers: dict[np.dtype, list[OutgoingRecords]] = defaultdict(list)
    sizes: dict[np.dtype, int] = defaultdict(int)
    for item in outgoing:
        if len(item.records):
            dtype = item.records.dtype
            buffers[dtype].append(item)
            sizes[dtype] += item.records.nbytes + (
                len(item.texts.values) if item.texts else 0
            )
            if sizes[dtype] >= _BUFFER_BYTES:
                del sizes[dtype]
                yield _pack(buffers.pop(dtype), span)
    yield from (_pack(items, span) for items in buffers.values())


def _pack(outgoing: list[OutgoingRecords], span: int) -> pa.RecordBatch:
    buckets = np.concatenate([item.buckets for item in outgoing])
    order = stable_argsort(buckets - buckets.min())
    records, buckets = (
        _concatenate([item.records for item in outgoing]).take(order),
        buckets[order],
    )
    texts = outgoing[0].texts and RaggedArray.concatenate(
        [item.texts for item in outgoing]
    ).take(order)
    width = records.itemsize
    bounds = run_offsets(buckets // span)
    block_starts = bounds[:-1]
    if span > 1:
        envelopes = np.zeros(len(records), _envelope_dtype(width))
        envelopes["record"] = records.view((np.void, width))
        envelopes["length"] = texts.lengths if texts else 0
        envelopes["gap"][1:] = np.diff(buckets)
        envelopes["gap"][block_starts] = buckets[block_starts] % span
        records = envelopes
    compressor = zstandard.ZstdCompressor(level=1)
    planes = [
        _compress(to_byte_planes(records[a:b]), compressor) for a, b in pairwise(bounds)
    ]
    contents = texts.merge(bounds).to_bytes() if texts else repeat(b"", len(planes))
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[block_starts] // span, pa.int64()),
            "width": np.full(len(planes), width),
            "planes": planes,
            "content": [
                content and compressor.compress(content) for content in contents
            ],
        }
    )


def _compress(planes: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    if planes.shape[1] < _LONG_PLANE:
        return compressor.compress(planes.ravel())
    frame = compressor.compressobj(size=planes.size)
    chunks = [
        frame.compress(p) + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    return b"".join([*chunks, frame.flush()])


def _open(block: _ShuffleBlock, dtype: np.dtype) -> BucketRecords:
    planes = np.frombuffer(zstandard.decompress(block.planes), np.uint8)
    content = np.frombuffer(
        block.content and zstandard.decompress(block.content), np.uint8
    )
    return BucketRecords(block.bucket, from_byte_planes(planes, dtype), content)


def _unpack(
    blocks: Iterator[_ShuffleBlock], dtype: np.dtype, divisible: bool
) -> Iterator[BucketRecords]:
    chunks, size = [], 0
    for block in blocks:
        chunks.append(_open(block, dtype))
        size += chunks[-1].nbytes
        if divisible and size >= _BUFFER_BYTES:
            size = 0
            yield _drain(chunks)
    if chunks:
        yield _drain(chunks)


def _combine_parts(
    chunks: Iterator[BucketRecords], combine: Callable[[BucketRecords], BucketRecords]
) -> BucketRecords:
    buffer, max_bytes = [], 4 * _BUFFER_BYTES
    for chunk in chunks:
        buffer.append(chunk)
        if sum(item.nbytes for item in buffer) > max_bytes:
            buffer = [combine(_drain(buffer))]
            max_bytes = max(max_bytes, 2 * buffer[0].nbytes)
    return _drain(buffer)


def _drain(chunks: list[BucketRecords]) -> BucketRecords:
    """Concatenate the chunks of one bucket, clearing the input list to free their memory."""
    records = _concatenate([chunk.records for chunk in chunks])
    merged = BucketRecords(
        chunks[0].bucket, records, np.concatenate([chunk.content for chunk in chunks])
    )
    chunks.clear()
    return merged


def _concatenate(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes to avoid NumPy's field-by-field copy."""
    if len(arrays) == 1:
        return arrays[0]
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )
