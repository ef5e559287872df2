"""Shared streaming utilities: file sources, restartable micro-batch processing and replay."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartreel.sources.scratch import scratch_scope
from cartreel.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession, path: str, table: str, batch_bytes: int = 8 << 30
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table``.

    A backlog is processed in micro-batches of at most ``batch_bytes``. A file larger than that
    forms its own batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)


class StreamJob:
    """Base class for streaming jobs that store their checkpoint and results in one directory.

    After a failure, Spark retries the uncommitted micro-batch with the same batch ID. Writes are
    labelled with that ID, so each batch is applied exactly once. There are no watermarks, so late
    data is never dropped.
    """

    table: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally using its own state store."""
        return stream_df

    def process(self, batch_df: DataFrame, label: str) -> None:
        """Update the stored results with one micro-batch of prepared rows."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the stored results as of the last committed batch."""
        raise NotImplementedError

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger at an ``interval`` such as ``"5 minutes"``, or process available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch_df, f"batch-{batch_id}")

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df).writeStream.outputMode("update").trigger(**trigger)
        )
        return writer.foreachBatch(process_batch).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Backfill from historical batches, restarting the query from its checkpoint for each."""
        input_dir = f"{self.folder}/inbox"
        for batch_df in batches:
            batch_df.write.mode("append").parquet(input_dir)
            self.start(
                read_stream(self.spark, input_dir, self.table)
            ).awaitTermination()
        return self.result()
