"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, adding the file system scheme if it is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toString()


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Like ``to_qualified_uri``, but unescaped, as Spark's catalog expects for locations."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path of a qualified URI, for code without a SparkSession."""
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it does not exist."""
    return sorted(_names(spark, directory))


def has_visible_entries(spark: SparkSession, directory: str) -> bool:
    """Return whether ``list_directory`` would find any entries, without fetching every name."""
    return any(_names(spark, directory))


def _names(spark: SparkSession, directory: str) -> Iterator[str]:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, directory)
    if filesystem.exists(hadoop_path):
        names = (
            status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
        )
        yield from (name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    filesystem, target_path = _resolve_hadoop_path(spark, f"{directory}/{name}")
    _, temp_path = _resolve_hadoop_path(spark, f"{directory}/_draft-{uuid4().hex}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        raise FileExistsError(f"{directory}/{name} was published by another writer")


class OwnedDirectory:
    """A uniquely named directory that only this process writes to and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)
