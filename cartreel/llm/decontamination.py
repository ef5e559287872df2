"""Benchmark contamination detection, including edited, shortened and truncated copies of items.

The benchmark is broadcast, and a single pass over the texts finds both full and partial matches
(see ``item_matcher``). Documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, sha2, xxhash64
from pyspark.sql.types import StructType

from cartreel.llm.arrays import RaggedArray
from cartreel.llm.corpus import (
    Batches,
    WorkerSingleton,
    filter_texts,
    hide_columns,
    text_batches,
)
from cartreel.llm.item_matcher import ItemMatcher, MatchTolerance
from cartreel.operators.joins import lookup, repartition_if_small
from cartreel.sources.scratch import materialize

# Holds about 70,000 items of a few sentences each, which use 300 MB of memory per worker.
BLOCK_BYTES = 16 << 20

_MATCH_SCHEMA = (
    "item_id bigint, distance bigint, error_budget bigint, extent string, matched_bytes bigint, "
    "item_bytes bigint"
)


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return a row for each ``doc_id, item_id`` pair where the document contains a benchmark item.

    Only the best match is reported. Its ``extent`` is ``whole``, falling back to ``segment`` or
    ``remnant``. ``distance`` is the edit distance out of an allowed ``error_budget``, and
    ``matched_bytes`` is the match length out of ``item_bytes``. There is no minimum item length, so
    use these lengths to screen out false positives. The corpus is scanned once per ``block_bytes``
    of benchmark text.

    Null and blank texts never match on either side. Null ids are passed through. Duplicate
    documents are each reported, while duplicate items are deduplicated. No rows are returned if
    either input is empty. Texts are never truncated, and other columns are ignored.
    """
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return _matches(texts_df, _blocks(benchmark_df, block_bytes), tolerance)


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""

    def is_clean(matcher: WorkerSingleton, texts: RaggedArray) -> np.ndarray:
        return np.bincount(matcher.get().search(texts)[0], minlength=len(texts)) == 0

    blocks = _blocks(benchmark_df, block_bytes)
    if len(blocks) == 1:
        return filter_texts(
            docs, partial(is_clean, _broadcast_matcher(blocks[0], tolerance))
        )
    df, restore_columns = hide_columns(docs, "text")
    df = df.withColumn("digest", sha2(col("text").cast("string"), 256))
    contaminated_df = (
        _matches(df.select("digest", "text"), blocks, tolerance)
        .select("digest")
        .distinct()
    )
    return restore_columns(
        lookup(df, materialize(contaminated_df), ["digest"], "left_anti")
    )


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    items_df = benchmark_df.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).distinct()
    num_blocks = -(
        -(items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) // block_bytes
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return [items_df.filter(block_id == i) for i in range(num_blocks)]


def _broadcast_matcher(
    block_df: DataFrame, tolerance: MatchTolerance
) -> WorkerSingleton:
    return WorkerSingleton(
        block_df.sparkSession, ItemMatcher, block_df.toArrow(), tolerance
    )


def _matches(
    texts_df: DataFrame, blocks: list[DataFrame], tolerance: MatchTolerance
) -> DataFrame:
    """Return the details of each match, keyed by the first column of ``texts_df``."""
    key_field, texts_df = texts_df.schema[0], repartition_if_small(texts_df)
    schema = StructType([key_field, *StructType.fromDDL(_MATCH_SCHEMA)])

    def match_batches(matcher: WorkerSingleton, batches: Batches) -> Batches:
        for rows, texts in text_batches(batches):
            row_indices, match_columns = matcher.get().search(texts)
            yield pa.record_batch(
                {
                    key_field.name: rows[key_field.name].take(row_indices),
                    **match_columns,
                }
            )

    def iter_block_matches() -> Iterator[DataFrame]:
        for block_df in blocks:
            matcher = _broadcast_matcher(block_df, tolerance)
            yield materialize(
                texts_df.mapInArrow(partial(match_batches, matcher), schema)
            )
            matcher.release()

    if len(blocks) == 1:
        return texts_df.mapInArrow(
            partial(match_batches, _broadcast_matcher(blocks[0], tolerance)), schema
        )
    return reduce(DataFrame.union, iter_block_matches())
