"""Exact substring deduplication: remove passages found in an earlier document (Lee et al., 2022).

A whole corpus is too large to index in one task, so the text is first partitioned into groups:

1. Only anchors are shuffled (see ``anchors``), which filters out most text. Each anchor shared by
   several rows is keyed by the text segment in which it first occurs; that is its group key.
2. The snippets covered by those anchors are shuffled by group. Snippets from earlier documents go
   into run-length Burrows-Wheeler indexes, and later ones are streamed against them.
3. The long matches are merged per document and removed from its text.

A hot anchor (flagged ``crowded``) is too frequent for one task and is never a shuffle key. Exact
copies of its snippets are matched map-side, and the rest are grouped by hashes of whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    lit,
    octet_length,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from cartreel.kernels.layout import stable_argsort
from cartreel.llm import parcels
from cartreel.llm.anchors import find_anchor_runs
from cartreel.llm.arrays import (
    RaggedArray,
    run_start_mask,
    factorize,
    find_sorted,
    records,
    run_offsets,
    splitmix64,
    slices,
    slice_by_budget,
)
from cartreel.llm.corpus import Batches, RowKey, hide_columns, settle, text_batches
from cartreel.llm.parcels import (
    BucketRecords,
    OutgoingRecords,
    assign_buckets,
    passthrough_buckets,
)
from cartreel.llm.snippets import LOCATION_DTYPE, SPAN_DTYPE, Snippets
from cartreel.operators.joins import repartition_if_small
from cartreel.session import get_parallelism

# A run of consecutive windows in a text. ``key`` holds its anchor at first, and later its group key.
_RUN = np.dtype(
    [("key", "<u8"), ("start", "<u4"), ("windows", "<u2"), ("crowded", "?")]
)
_OCCURRENCE = np.dtype([*_RUN.descr, ("row", "<i8")])
_CANDIDATE_SCHEMA = "row bigint, runs binary, load bigint"
_SPAN_SCHEMA = "row bigint, starts array<int>, stops array<int>"

# Longer segments duplicate fewer bytes where snippets overlap, but fewer of them are exact copies.
_SEGMENT_BYTES = 128

# An anchor is hot if it occurs this often in the sample. Sampling affects only partitioning.
_HOT_ANCHOR_SAMPLE_COUNT = 32
_MAX_HOT_ANCHORS = 1 << 22
_SNIPPETS_PER_STEP = 1 << 17
_MAX_ID = 2**63 - 1


def find_repeats(
    docs: DataFrame, min_bytes: int = 50, bucket_bytes: int = 12 << 20
) -> DataFrame:
    """Find duplicate passages and return ``doc_id, n_bytes, spans, kept`` for every row.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs in a document with
    a smaller id. ``spans`` lists the maximal removed ranges as byte offsets ``start, stop``, and
    ``kept`` holds the remaining bytes, which may end mid-character. ``bucket_bytes`` limits how
    much text a task searches at once and does not affect the result.

    Null text is treated as empty. Repeats within a document, or between rows with the same id, are
    kept. Null ids sort last. Duplicate rows are each returned, and empty input gives empty output.
    Texts are never truncated, and other columns are ignored.
    """
    spans_df = _with_spans(docs.select("doc_id", "text"), min_bytes, bucket_bytes)
    return spans_df.select(
        "doc_id",
        octet_length(_text_bytes()).cast("long").alias("n_bytes"),
        arrays_zip(col("starts").alias("start"), col("stops").alias("stop")).alias(
            "spans"
        ),
        _text_without_spans(whole_characters=False).cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, bucket_bytes: int = 12 << 20
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, leaving other columns unchanged.

    A character that partly overlaps a span is removed entirely. Rows reduced to nothing but
    whitespace are dropped. Rows with no spans are kept, even if their text is null or empty.
    """
    df, restore_columns = hide_columns(docs, "doc_id", "text")
    is_unchanged = size("starts") == 0
    text = when(is_unchanged, col("text")).otherwise(
        _text_without_spans(whole_characters=True)
    )
    deduped_df = _with_spans(df, min_bytes, bucket_bytes).withColumn("text", text)
    return restore_columns(deduped_df.filter(is_unchanged | col("text").rlike(r"\S")))


def _with_spans(df: DataFrame, min_bytes: int, bucket_bytes: int) -> DataFrame:
    """Add ``starts`` and ``stops`` array columns with the offsets of each row's duplicate spans."""
    if not 2 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be between 2 and 1000")
    row_key = RowKey.of(df)
    order = coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("order")
    texts_df = row_key.distinct(df.select("doc_id", "text")).select(
        "row", order, "text"
    )
    candidates_df = settle(_find_candidate_runs(texts_df, min_bytes, bucket_bytes))
    spans_df = settle(_match_snippets(texts_df, candidates_df, min_bytes, bucket_bytes))
    empty_array = array().cast("array<int>")
    joined_df = row_key.add(df).join(spans_df, "row", "left")
    return joined_df.withColumns(
        {name: coalesce(name, empty_array) for name in ("starts", "stops")}
    )


def _find_hot_anchors(
    texts_df: DataFrame, length: int, hot_threshold: int
) -> np.ndarray:
    """Return the anchors estimated to occur at least ``hot_threshold`` times, sorted ascending."""

    def extract_anchors(batches: Batches) -> Batches:
        for _, texts in text_batches(batches):
            yield pa.record_batch(
                {"anchor": find_anchor_runs(texts, length)[0].view(np.int64)}
            )

    sample_df = texts_df.select("text").sample(
        _HOT_ANCHOR_SAMPLE_COUNT / hot_threshold, seed=0
    )
    counts_df = (
        sample_df.mapInArrow(extract_anchors, "anchor bigint").groupBy("anchor").count()
    )
    hot_anchors = counts_df.filter(col("count") >= _HOT_ANCHOR_SAMPLE_COUNT).toArrow()
    return np.sort(hot_anchors["anchor"].to_numpy().view(np.uint64))


def _find_candidate_runs(
    texts_df: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return each row's ``runs`` of possibly duplicated windows and their ``load`` in bytes."""
    spark = texts_df.sparkSession
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(total_bytes // bucket_bytes + 1, get_parallelism(spark))
    hot_threshold = max(
        bucket_bytes // (16 * _SEGMENT_BYTES),
        total_bytes // _MAX_HOT_ANCHORS,
        _HOT_ANCHOR_SAMPLE_COUNT,
    )
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(texts_df, length, hot_threshold)
    )

    def emit_occurrences(batches: Batches) -> Iterator[OutgoingRecords]:
        for batch, texts in text_batches(batches):
            anchors, positions, windows = find_anchor_runs(texts, length)
            text_idx = texts.owner(positions)
            bucket_ids = assign_buckets(anchors, n_buckets)
            occurrences = records(
                _OCCURRENCE,
                # 32 bits are enough within a bucket, as a hash collision only adds a candidate.
                key=(anchors >> 16).astype(np.uint32),
                start=positions - texts.offsets[text_idx],
                windows=windows,
                crowded=find_sorted(hot_anchors.value, anchors) >= 0,
                row=batch["row"].to_numpy()[text_idx],
            )
            bucket_ids[occurrences["crowded"]] = passthrough_buckets(
                assign_buckets(occurrences["row"][occurrences["crowded"]], n_buckets)
            )
            yield OutgoingRecords(occurrences, bucket_ids)

    def assign_groups(arrived: BucketRecords) -> Iterator[OutgoingRecords]:
        shared = _assign_group_keys(arrived.records)
        yield OutgoingRecords(shared, assign_buckets(shared["row"], n_buckets))

    occurrences_df = parcels.map_to_buckets(
        repartition_if_small(texts_df.drop("order")), emit_occurrences, n_buckets
    )
    grouped_df = parcels.reshuffle(
        occurrences_df, _OCCURRENCE, assign_groups, n_buckets
    )
    return parcels.reduce_buckets(
        grouped_df,
        _OCCURRENCE,
        partial(_merge_runs_by_row, length=length),
        _CANDIDATE_SCHEMA,
    )


def _assign_group_keys(occurrences: np.ndarray) -> np.ndarray:
    """Return occurrences of anchors shared by several rows, keyed by the anchor's first segment."""
    _, anchor_ids = factorize(occurrences["key"])
    repeated = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)
    order = np.lexsort(
        (
            occurrences["start"][repeated],
            occurrences["row"][repeated],
            anchor_ids[repeated],
        )
    )
    occurrences = occurrences.take(repeated[order])
    bounds = run_offsets(occurrences["key"])
    first = occurrences.take(bounds[:-1])
    last = occurrences.take(bounds[1:] - 1)
    counts = np.diff(bounds)
    segment_keys = (splitmix64(first["row"]) >> 16) + first["start"] // _SEGMENT_BYTES
    occurrences["key"] = np.repeat(segment_keys, counts)
    return occurrences.compress(np.repeat(first["row"] != last["row"], counts))


def _merge_runs_by_row(arrived: BucketRecords, length: int) -> pa.RecordBatch:
    """Merge adjacent runs of the same group, up to two segments long, and collect them per row."""
    occurrences = arrived.records
    occurrences = occurrences.take(
        stable_argsort(factorize(occurrences["row"])[1] << 31 | occurrences["start"])
    )
    starts = occurrences["start"]
    stops = occurrences["start"] + occurrences["windows"]
    is_boundary = run_start_mask(
        occurrences["row"], occurrences["key"], occurrences["crowded"]
    ) | (starts != np.roll(stops, 1))
    chunk_ids = (starts - starts[is_boundary][np.cumsum(is_boundary) - 1]) // (
        2 * _SEGMENT_BYTES
    )
    first_idx = np.flatnonzero(
        is_boundary | run_start_mask(chunk_ids) | occurrences["crowded"]
    )
    runs = records(_RUN, **{name: occurrences[name][first_idx] for name in _RUN.names})
    runs["windows"] = windows = np.add.reduceat(
        occurrences["windows"], first_idx, dtype=np.int64
    )
    run_bytes = windows + (length + LOCATION_DTYPE.itemsize) * np.where(
        runs["crowded"], windows, 1
    )
    bounds = run_offsets(occurrences["row"][first_idx])
    return pa.record_batch(
        {
            "row": occurrences["row"][first_idx[bounds[:-1]]],
            "runs": RaggedArray(runs, bounds).to_binary(),
            "load": RaggedArray(run_bytes, bounds).sums(),
        }
    )


def _match_snippets(
    texts_df: DataFrame, candidates_df: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return ``row, starts, stops`` for the rows that contain a duplicate passage."""
    total_bytes = candidates_df.agg(F.sum("load")).first()[0] or 0
    n_buckets = max(
        total_bytes // bucket_bytes + 1, get_parallelism(texts_df.sparkSession)
    )

    def bucket_by_group(snippets: Snippets) -> OutgoingRecords:
        return OutgoingRecords(
            snippets.places,
            assign_buckets(snippets.places["group"], n_buckets),
            snippets.texts,
        )

    def partition_snippets(batches: Batches) -> Iterator[OutgoingRecords]:
        for snippets, is_hot in _extract_snippets(batches, length):
            yield bucket_by_group(snippets.take(np.flatnonzero(~is_hot)))
            spans, unmatched = snippets.take(np.flatnonzero(is_hot)).settle_copies()
            yield OutgoingRecords(
                spans, passthrough_buckets(assign_buckets(spans["row"], n_buckets))
            )
            for chunk in slice_by_budget(
                unmatched.texts.offsets, 4 * _SNIPPETS_PER_STEP
            ):
                windows = unmatched.take(
                    np.arange(chunk.start, chunk.stop)
                ).single_windows()
                spans, windows = windows.settle_copies()
                yield OutgoingRecords(
                    spans, passthrough_buckets(assign_buckets(spans["row"], n_buckets))
                )
                yield bucket_by_group(windows)

    def match_bucket(arrived: BucketRecords) -> Iterator[OutgoingRecords]:
        contents = RaggedArray.from_lengths(arrived.content, arrived.records["size"])
        spans = Snippets(arrived.records, contents, length).repeated_spans()
        yield OutgoingRecords(spans, assign_buckets(spans["row"], n_buckets))

    snippets_df = parcels.map_to_buckets(
        texts_df.join(candidates_df.drop("load"), "row"), partition_snippets, n_buckets
    )
    return parcels.reduce_buckets(
        parcels.reshuffle(snippets_df, LOCATION_DTYPE, match_bucket, n_buckets),
        SPAN_DTYPE,
        _merge_spans,
        _SPAN_SCHEMA,
    )


def _extract_snippets(
    batches: Batches, length: int
) -> Iterator[tuple[Snippets, np.ndarray]]:
    """Yield the snippets covered by the runs, with a mask of those whose anchor is hot."""
    for batch, texts in text_batches(batches):
        runs_by_row = RaggedArray.from_binary(batch["runs"], _RUN)
        for chunk in slices(len(runs_by_row.values), _SNIPPETS_PER_STEP):
            runs, text_idx = runs_by_row.values[chunk], runs_by_row.owner(
                np.arange(chunk.start, chunk.stop)
            )
            starts = runs["start"]
            sizes = runs["windows"] + (length - 1)
            doc_fields = {
                name: batch[name].to_numpy()[text_idx] for name in ("order", "row")
            }
            locations = records(
                LOCATION_DTYPE,
                group=runs["key"],
                start=starts,
                size=sizes,
                **doc_fields,
            )
            contents = RaggedArray.from_slices(
                texts.values, texts.offsets[text_idx] + starts, sizes
            )
            yield Snippets(locations, contents, length), runs["crowded"]


def _merge_spans(arrived: BucketRecords) -> pa.RecordBatch:
    """Merge the overlapping or adjacent spans of each row."""
    spans = arrived.records
    first_idx, row_codes = factorize(spans["row"])
    starts = np.sort(row_codes << 32 | spans["start"])
    stops = np.sort(row_codes << 32 | spans["stop"])
    has_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, has_gap)]
    stops = stops[np.append(has_gap, True)]
    bounds = run_offsets(starts >> 32)
    return pa.record_batch(
        {
            "row": spans["row"][first_idx],
            "starts": RaggedArray(starts.astype(np.int32), bounds).to_lists(),
            "stops": RaggedArray(stops.astype(np.int32), bounds).to_lists(),
        }
    )


def _text_bytes() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def _text_without_spans(whole_characters: bool) -> Column:
    """Return the bytes of ``text`` outside the spans as a string column."""

    def concat_gaps(content: Column) -> Column:
        def align_to_char_boundary(offset: Column, direction: int) -> Column:
            def is_continuation_byte(step: int) -> Column:
                byte = substring(content, offset + step * direction + 1, 1)
                return byte.between(lit(b"\x80"), lit(b"\xbf"))

            def skip_continuation_byte(acc: Column, step: int) -> Column:
                return when(is_continuation_byte(step), acc).otherwise(step)

            return offset + direction * reduce(
                skip_continuation_byte, (2, 1, 0), lit(3)
            )

        def extract_gap(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = align_to_char_boundary(start, 1)
                stop = align_to_char_boundary(stop, -1)
            return substring(content, start + 1, stop - start).cast("string")

        gap_starts = array_prepend("stops", 0)
        gap_stops = array_append("starts", octet_length(content))
        return array_join(zip_with(gap_starts, gap_stops, extract_gap), "")

    # Wrap the bytes in a one-element array so the text is cast once rather than once per span.
    return transform(array(_text_bytes()), concat_gaps)[0]
