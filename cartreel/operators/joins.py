"""Skew-aware join and repartitioning helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cartreel.session import get_broadcast_threshold, run_concurrently, get_parallelism
from cartreel.sources.scratch import keeping_only, materialize

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Hot keys are detected from a sample. Sampling affects only partitioning, never the join result.
_HOT_KEY_SAMPLE_FRACTION = 0.01


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table, or a selection from one, is small enough to broadcast."""
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def materialize_jobs(
    table: DataFrame, *jobs: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Materialize the results of jobs on a materialized table, discarding their intermediate data.

    Jobs run concurrently on a small table. On a large table they run sequentially, so only one
    job uses scratch disk space at a time.
    """
    wrapped_jobs = [partial(keeping_only, table.sparkSession, job) for job in jobs]
    if fits_broadcast(table):
        return run_concurrently(table.sparkSession, *wrapped_jobs)
    return [job() for job in wrapped_jobs]


def _underutilizes_cores(df: DataFrame) -> bool:
    """Return whether a scan is too small to be split across all cores."""
    return estimate_size_bytes(df) < get_parallelism(df.sparkSession) * _MIN_SPLIT_BYTES


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive work. Large scans are unchanged."""
    return (
        df.repartition(get_parallelism(df.sparkSession), *keys)
        if _underutilizes_cores(df)
        else df
    )


def partition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by evenly distributed keys, using all cores even if it is small."""
    return (
        repartition_if_small(df, *keys)
        if _underutilizes_cores(df)
        else df.repartition(*keys)
    )


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed facts to a materialized lookup table with few rows per key.

    The table is broadcast if it fits the broadcast threshold. Otherwise hot keys are salted to
    spread their fact rows across tasks, and the matching table rows are replicated for each salt.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The fact columns come first.
    """
    if fits_broadcast(table):
        joined = facts.join(broadcast(table), list(keys), how)
    else:
        salter = _KeySalter(facts, keys)
        joined = salter.join(salter.deal(facts), table, how)
    lookup_cols = (
        [name for name in table.columns if name not in keys]
        if how in ("inner", "left")
        else []
    )
    return joined.selectExpr(*(f"`{name}`" for name in [*facts.columns, *lookup_cols]))


@contextmanager
def repeated_lookup(
    facts: DataFrame, like: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner joins the facts to tables similar in size to ``like``.

    ``like`` must be materialized. If it is too large to broadcast, the facts are salted,
    partitioned and sorted once, so each join shuffles only the lookup table.
    """
    if fits_broadcast(like):
        yield lambda table: facts.join(broadcast(table), list(keys))
        return
    salter = _KeySalter(facts, keys)
    salted_facts = (
        salter.deal(facts).repartition(*salter.keys).sortWithinPartitions(*salter.keys)
    )
    salted_facts.persist()
    try:
        salted_facts.count()
        yield lambda table: salter.join(salted_facts, table, "inner")
    finally:
        salted_facts.unpersist()


class _KeySalter:
    """Salts hot join keys so that no salted key fills more than half a shuffle partition."""

    def __init__(self, facts: DataFrame, keys: Sequence[str]) -> None:
        self.keys = [*keys, "_salt"]
        self._key_hash = xxhash64(*keys)
        # Nested values of a stored struct or array are nullable, so the cast type must be too.
        self._key_types = {key: facts.schema.toNullable()[key].dataType for key in keys}
        num_slots = 2 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample = facts.select(self._key_hash.alias("_key")).sample(
            _HOT_KEY_SAMPLE_FRACTION, seed=0
        )
        key_counts = materialize(sample.groupBy("_key").count())
        sample_size = key_counts.agg(F.sum("count")).first()[0] or 1
        # A hot key holds over 1 / num_slots of the rows, so there are fewer than num_slots of them.
        self._hot = key_counts.select(
            "_key", ceil(col("count") * num_slots / sample_size).alias("_ways")
        ).filter(col("_ways") > 1)

    def _with_ways(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key", self._key_hash)
        return (
            hashed.join(broadcast(self._hot), "_key", "left")
            .fillna({"_ways": 1})
            .drop("_key")
        )

    def deal(self, facts: DataFrame) -> DataFrame:
        """Add a ``_salt`` column by hashing each row's values and source partition id.

        This spreads duplicate rows as well, and stays deterministic across task retries.
        """
        row_hash = xxhash64(spark_partition_id(), *facts.columns)
        salt = when(col("_ways") > 1, pmod(row_hash, col("_ways")))
        return (
            self._with_ways(facts).withColumn("_salt", salt.otherwise(0)).drop("_ways")
        )

    def join(self, salted_facts: DataFrame, table: DataFrame, how: str) -> DataFrame:
        aligned = table.withColumns(
            {k: col(k).cast(t) for k, t in self._key_types.items()}
        )
        salts = explode(sequence(lit(0), col("_ways") - 1))
        replicated = self._with_ways(aligned).withColumn("_salt", salts).drop("_ways")
        return salted_facts.join(replicated, self.keys, how).drop("_salt")
