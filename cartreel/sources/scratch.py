"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a DataFrame there truncates its lineage, protects it against executor loss, and gives
downstream joins its actual size instead of an estimate. Upstream shuffle files are cleaned up
immediately; Spark would otherwise keep them on disk until the driver garbage-collects them.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartreel.sources.files import OwnedDirectory

CHECKPOINT_DIR = "spark.checkpoint.dir"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_output_root: ContextVar[str | None] = ContextVar("output_root", default=None)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: a reference count of jobs that need shuffle cleanup, and the original config value.
_cleanup_by_session: dict[SparkSession, tuple[int, str]] = {}
_cleanup_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode.

    Local sessions fall back to a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="cartreel-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_current_scope.get() or get_scratch_root(spark)}/cartreel-{purpose}-{uuid4().hex}"


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a path for a persistent table or model, under the ``outputs_under`` root if set."""
    root = _output_root.get()
    return f"{root}/{purpose}" if root else new_scratch_path(spark, purpose)


@contextmanager
def outputs_under(folder: str) -> Iterator[None]:
    """Write one built-in analysis's outputs to a new directory, one subdirectory per purpose."""
    token = _output_root.set(folder)
    try:
        yield
    finally:
        _output_root.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write inside the block.

    The Spark config is session-wide, so the last job to exit restores its original value.
    """
    with _cleanup_lock:
        ref_count, original_value = _cleanup_by_session.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        _cleanup_by_session[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if ref_count := _cleanup_by_session.pop(spark)[0] - 1:
                _cleanup_by_session[spark] = ref_count, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_value)


def store(rows: DataFrame, path: str, spark: SparkSession | None = None) -> DataFrame:
    """Write a new Parquet table and read it back, optionally in another session."""
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once."""
    return store(rows, new_scratch_path(rows.sparkSession, "table"), spark)


class ReplaceableScratchTable:
    """An intermediate table that can be replaced repeatedly, retaining only its latest version."""

    def __init__(self, spark: SparkSession, purpose: str = "latest") -> None:
        self._spark = spark
        self._parent = new_scratch_path(spark, purpose)
        self._folder: OwnedDirectory | None = None

    def replace(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Write each DataFrame in a separate job and return their union.

        The inputs may read the previous version, which is deleted only after all are written.
        """
        version_dir = OwnedDirectory(self._spark, self._parent, "version")
        stored_dfs = [
            store(df, f"{version_dir.path}/{index}") for index, df in enumerate(dfs)
        ]
        self.clear()
        self._folder = version_dir
        return reduce(DataFrame.union, stored_dfs)

    def clear(self) -> None:
        if self._folder:
            self._folder.remove()
        self._folder = None


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    DataFrames built inside the block must be written elsewhere before it exits.
    """
    scope_dir = OwnedDirectory(spark, get_scratch_root(spark), "cartreel-scope")
    token = _current_scope.set(scope_dir.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scope_dir.remove()


def keeping_only(spark: SparkSession, result: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame returned by ``result`` and delete its intermediate tables."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return store(result(), path)
