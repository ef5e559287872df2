"""Tables bucketed and sorted by a key, so that lookups never shuffle the table.

Spark keeps bucketing metadata in its catalog. This module keeps it in the table directory instead,
and registers an external table in the current database only while writing or opening it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartreel.functions.text import to_sql_literals
from cartreel.operators.joins import estimate_size_bytes
from cartreel.sources import files
from cartreel.sources.scratch import materialize

BUCKET_BYTES = 64 << 20

# Spark's default limit on the number of buckets.
_MOST_BUCKETS = 100_000
_DESCRIPTION = "_buckets.json"


def write_bucketed(stored: DataFrame, path: str, key: str) -> None:
    """Write a materialized table, or a selection from one, to a new directory, one file per bucket.

    Each ``key`` value should have few rows. The output can also be read as plain Parquet.
    """
    spark, stored = stored.sparkSession, (
        stored if stored.inputFiles() else materialize(stored)
    )
    n_buckets = min(estimate_size_bytes(stored) // BUCKET_BYTES + 1, _MOST_BUCKETS)
    with _temp_table_name(spark) as table_name:
        writer = (
            stored.repartition(n_buckets, key)
            .write.bucketBy(n_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            table_name, "parquet", path=files.to_absolute_path(spark, path)
        )
    schema_ddl = ", ".join(
        f"{column} {data_type}" for column, data_type in stored.dtypes
    )
    metadata = {"key": key, "buckets": n_buckets, "columns": schema_ddl}
    files.write_text_atomically(spark, path, _DESCRIPTION, json.dumps(metadata))


@dataclass(frozen=True)
class BucketedTable:
    """A table written by ``write_bucketed``, with ``rows`` exposed as a bucketed scan."""

    rows: DataFrame
    key: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BucketedTable:
        metadata = json.loads(files.read_text(spark, f"{path}/{_DESCRIPTION}"))
        schema_ddl, key, n_buckets = (
            metadata[field] for field in ("columns", "key", "buckets")
        )
        location = to_sql_literals([files.to_absolute_path(spark, path)])
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({key})"
                f" SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION {location}"
            )
            return cls(spark.table(table_name), key, n_buckets)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return rows matching the single-column ``keys``, shuffling only the distinct keys."""
        # Match the bucket count: if the keys had more partitions, Spark would shuffle the table.
        partitioned_keys = (
            keys.toDF(self.key).distinct().repartition(self.buckets, self.key)
        )
        return self.rows.join(partitioned_keys, self.key, "left_semi")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files are kept."""
    table_name = f"cartreel_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
