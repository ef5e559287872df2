"""Helpers for running Arrow functions over corpus texts in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartreel.llm.arrays import RaggedArray, slice_by_budget
from cartreel.operators.joins import repartition_if_small
from cartreel.sources.scratch import new_scratch_path, store

Batches = Iterator[pa.RecordBatch]

# Maximum bytes of text that a task processes at once. A longer text gets its own batch.
BATCH_BYTES = 4 << 20


def text_batches(
    batches: Batches, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield batch slices with the UTF-8 bytes of their ``text`` column, treating nulls as empty."""
    for batch in batches:
        for row_slice in slice_by_budget(
            RaggedArray.from_binary(batch["text"]).offsets, batch_bytes
        ):
            rows = batch[row_slice]
            yield rows, RaggedArray.from_binary(rows["text"])


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input that is sorted by an integer key so that no key spans two batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        if batch.num_rows:
            keys = batch[key].to_numpy()
            last_key_start = int(np.searchsorted(keys, keys[-1]))
            pending = batch[last_key_start:]
            if last_key_start:
                yield batch[:last_key_start]
    if pending is not None:
        yield pending


def map_texts(
    docs: DataFrame, func: Callable[[RaggedArray], Sequence], output_ddl: str
) -> DataFrame:
    """Replace ``text`` with the ``output_ddl`` columns that ``func`` computes per batch of texts."""
    passthrough_schema = docs.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])

    def map_batches(batches: Batches) -> Batches:
        for rows, texts in text_batches(batches):
            yield pa.record_batch(
                [*rows.select(passthrough_schema.names), *func(texts)], schema.names
            )

    return repartition_if_small(docs).mapInArrow(map_batches, schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[RaggedArray], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, preserving all columns."""

    def filter_batches(batches: Batches) -> Batches:
        for rows, texts in text_batches(batches):
            yield rows.filter(predicate(texts))

    df, restore_columns = hide_columns(docs, "text")
    return restore_columns(
        repartition_if_small(df).mapInArrow(filter_batches, df.schema)
    )


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return docs.select("doc_id", text.alias("text"))


def hide_columns(
    df: DataFrame, *visible_cols: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rename all columns except ``visible_cols`` to avoid name collisions with temporary columns.

    Also returns a function that selects the original columns and restores their names.
    """
    aliases = [
        name if name in visible_cols else f"_hidden{i}"
        for i, name in enumerate(df.columns)
    ]
    return df.toDF(*aliases), lambda result_df: result_df.select(*aliases).toDF(
        *df.columns
    )


@dataclass(frozen=True)
class RowKey:
    """A non-null 64-bit key for joining results back to their rows, stable across task retries.

    The key is the id itself if ids are unique. Otherwise it is a hash of the id and content, which
    only duplicate rows share.
    """

    column: Column
    unique: bool

    @staticmethod
    def of(
        df: DataFrame,
        id_column: str = "doc_id",
        content_cols: Sequence[str] = ("text",),
    ) -> RowKey:
        row_count, distinct_id_count = df.agg(
            count("*"), count_distinct(id_column)
        ).first()
        if row_count == distinct_id_count:
            return RowKey(col(id_column).cast("long"), True)
        key_cols = [id_column, *content_cols]
        return RowKey(xxhash64(*key_cols, *map(isnull, key_cols)), False)

    def add(self, df: DataFrame) -> DataFrame:
        """Add the key as a ``row`` column."""
        return df.withColumn("row", self.column)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Add the key as a ``row`` column and deduplicate on it."""
        return self.add(df) if self.unique else self.add(df).dropDuplicates(["row"])


def settle(df: DataFrame, path: str | None = None) -> DataFrame:
    """Checkpoint ``df``, by default to the shared scratch directory, and free upstream shuffles.

    Jobs that shuffle the corpus several times then only need disk space for one shuffle at a time.
    """
    return store(df, path or new_scratch_path(df.sparkSession, "table"))


class WorkerSingleton:
    """An object built from broadcast data once per Python worker and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *inputs: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"inputs": inputs})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["inputs"])
        return state["built"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call this only once no job will use the object again."""
        self._shared.destroy()
