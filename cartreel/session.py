"""Spark session setup, library configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.cartreel.broadcastBytes"
SHUFFLE_BYTES_KEY = "spark.cartreel.shuffleBytes"
TASK_ENTRIES_KEY = "spark.cartreel.taskEntries"

_MAX_CONCURRENT_JOBS = 6

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so keep it on disk in RocksDB instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cartreel",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the library. Any other session also works."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides. Jobs in the original session are unaffected."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder may have set cluster-level configs, which cannot be modified at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum on-disk size, in bytes, of a table that a join may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(10 * 1024 * 1024)))


def get_max_shuffle_bytes(spark: SparkSession) -> int:
    """Return the per-job shuffle limit in bytes. Larger fits and searches run as multiple jobs."""
    return int(
        spark.conf.get(
            SHUFFLE_BYTES_KEY, str(get_parallelism(spark) * 512 * 1024 * 1024)
        )
    )


def task_entries(spark: SparkSession) -> int:
    """Return the per-task limit on an operand's matrix entries. Larger ones split into blocks."""
    return int(spark.conf.get(TASK_ENTRIES_KEY, "2000000"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
        return [future.result() for future in futures]
