"""Versioned output tables with crash-safe, idempotent writes.

Each write goes to a new subdirectory and is committed only once its marker file exists. Nothing is
overwritten, so readers never see partial results. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, month, year

from cartreel.operators.joins import fits_broadcast
from cartreel.sources import files
from cartreel.sources.scratch import freeing_shuffles, materialize


@dataclass
class PendingVersion:
    """An uncommitted version: its output directory and the metadata for its commit marker."""

    name: str
    path: str
    notes: dict = field(default_factory=dict)


class VersionLog:
    """A commit log of the labelled writes to one directory, oldest first."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._marker_folder = f"{path}/finished"
        self._markers = files.list_directory(spark, self._marker_folder)
        self._written: list[files.OwnedDirectory] = []

    def __len__(self) -> int:
        return len(self._markers)

    def __contains__(self, label: str) -> bool:
        return label in self._labels()

    def index(self, label: str) -> int:
        """Return the index in ``folders()`` of the first version with the given label."""
        return self._labels().index(label)

    def folders(self) -> list[str]:
        return [f"{self.path}/{marker.partition('.')[0]}" for marker in self._markers]

    def latest(self) -> str:
        if not self._markers:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        return self.folders()[-1]

    def latest_notes(self) -> dict:
        if not self._markers:
            return {}
        return json.loads(
            files.read_text(self.spark, f"{self._marker_folder}/{self._markers[-1]}")
        )

    @contextmanager
    def write(self, label: str) -> Iterator[PendingVersion]:
        """Yield a pending version and commit it if the block exits without an error."""
        version_dir = files.OwnedDirectory(self.spark, self.path, f"{len(self):08d}")
        pending = PendingVersion(version_dir.name, version_dir.path)
        yield pending
        marker = f"{pending.name}.{quote(label, safe='')}"
        files.write_text_atomically(
            self.spark, self._marker_folder, marker, json.dumps(pending.notes)
        )
        self._markers.append(marker)
        self._written.append(version_dir)

    def expire(self, active_versions: Collection[str]) -> None:
        """Delete the data of versions written by this instance, except ``active_versions``.

        Commit markers are retained, so their labels still count as committed.
        """
        for version_dir in self._written:
            if version_dir.name not in active_versions:
                version_dir.remove()
        self._written = [
            version_dir
            for version_dir in self._written
            if version_dir.name in active_versions
        ]

    def _labels(self) -> list[str]:
        return [unquote(marker.partition(".")[2]) for marker in self._markers]


class AppendTable:
    """An append-only table that writes each labelled batch exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.versions = VersionLog(spark, path)
        self._reader = spark.read.schema(schema)

    def read(self) -> DataFrame:
        return self._reader.parquet(*self.versions.folders())

    def append(self, label: str, df: DataFrame) -> None:
        if label not in self.versions:
            with self.versions.write(label) as pending, freeing_shuffles(
                df.sparkSession
            ):
                df.write.parquet(pending.path)


def month_partition(date_column: str) -> Column:
    """Return a yyyyMM partition value (e.g. 202403), so loads touch only recent partitions."""
    return year(date_column) * 100 + month(date_column)


class MergeTable:
    """A partitioned copy-on-write table whose merges rewrite only the affected partitions.

    ``partition`` is a low-cardinality integer expression over the ``key`` columns, such as a month.
    ``combine`` reduces the existing rows and changes for each key to the rows that should be stored.
    Changes must be valid to store as is, since the initial load skips ``combine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.versions = VersionLog(spark, path)
        self._reader = spark.read.schema(schema)
        self._key = list(key)
        self._partition = partition
        self._combine = combine
        self._version_of: dict[str, str] = self.versions.latest_notes()

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {str(row[0]) for row in df.select(self._partition).distinct().collect()}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        manifest = self._version_of
        selected = (
            manifest.keys() if partitions is None else manifest.keys() & set(partitions)
        )
        paths = [
            f"{self.versions.path}/{manifest[part]}/part={part}"
            for part in sorted(selected)
        ]
        return self._reader.parquet(*paths)

    def superseded(self) -> list[str]:
        """List the directories replaced by later merges, for a retention job to delete."""
        spark = self.versions.spark
        path = self.versions.path
        active_paths = {
            f"{path}/{name}/part={part}" for part, name in self._version_of.items()
        }
        all_paths = (
            f"{v}/{p}"
            for v in self.versions.folders()
            for p in files.list_directory(spark, v)
        )
        return [directory for directory in all_paths if directory not in active_paths]

    def expire(self) -> None:
        """Delete the versions written by this instance that later merges have fully superseded."""
        self.versions.expire(set(self._version_of.values()))

    def merge(self, label: str, changes_df: DataFrame) -> bool:
        """Upsert rows. Return False without writing if ``label`` was already merged."""
        if label in self.versions:
            return False
        affected_partitions: set[str] = set()
        if self._version_of:
            changes_df = materialize(changes_df, self.versions.spark)
            affected_partitions = self.partitions_of(changes_df)
            output_df = self._merged(self.read(affected_partitions), changes_df)
        else:
            output_df = self._by_partition(changes_df)
        with self.versions.write(label) as pending:
            output_df.write.partitionBy("part").parquet(pending.path)
            pending.notes = {
                p: name
                for p, name in self._version_of.items()
                if p not in affected_partitions
            }
            for partition_dir in files.list_directory(
                self.versions.spark, pending.path
            ):
                pending.notes[partition_dir.removeprefix("part=")] = pending.name
        self._version_of = pending.notes
        return True

    def _merged(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply changes. If their keys can be broadcast, unaffected rows skip the shuffle."""
        keys_df = changes_df.select(*self._key)
        if not fits_broadcast(keys_df):
            return self._by_partition(
                self._combine(existing_df.unionByName(changes_df))
            )
        matched_df = existing_df.join(broadcast(keys_df), self._key, "left_semi")
        unchanged_df = existing_df.join(broadcast(keys_df), self._key, "left_anti")
        merged_df = self._by_partition(
            self._combine(matched_df.unionByName(changes_df))
        )
        return merged_df.unionByName(unchanged_df.withColumn("part", self._partition))

    def _by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files; Spark splits oversized partitions."""
        return df.withColumn("part", self._partition).hint("rebalance", "part")


class LayeredTable:
    """A keyed merge-on-read table for scattered updates, where a merge writes only its own batch.

    Each batch becomes a layer, and ``combine`` resolves rows with the same key at read time; it
    must be independent of row order. Once ``FAN_IN`` similarly sized layers accumulate, they are
    compacted into one, which keeps write amplification logarithmic and the layer count low.
    """

    FAN_IN = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.versions = VersionLog(spark, path)
        self._reader = spark.read.schema(schema)
        self._key = list(key)
        self._combine = combine
        self._rows_of: dict[str, int] = self.versions.latest_notes()

    def read(self) -> DataFrame:
        """Read the current rows. If later layers are small, unchanged base rows skip the shuffle."""
        layer_names = list(self._rows_of)
        base_df = self._layers(layer_names[:1])
        changes_df = self._layers(layer_names[1:])
        if len(layer_names) < 2:
            return base_df
        keys_df = changes_df.select(*self._key)
        if not fits_broadcast(keys_df):
            return self._combine(self._layers(layer_names))
        matched_df = base_df.join(broadcast(keys_df), self._key, "left_semi")
        unchanged_df = base_df.join(broadcast(keys_df), self._key, "left_anti")
        return unchanged_df.unionByName(
            self._combine(matched_df.unionByName(changes_df))
        )

    def merge(self, label: str, changes_df: DataFrame) -> bool:
        """Add a pre-combined batch as a layer. Return False if ``label`` was already merged."""
        if label in self.versions:
            return False
        self._write(label, changes_df, replacing=[])
        while layers_to_compact := self._piled_up():
            self._write(
                "compacted",
                self._combine(self._layers(layers_to_compact)),
                replacing=layers_to_compact,
            )
        return True

    def superseded(self) -> list[str]:
        """List the directories replaced by compaction, for a retention job to delete."""
        spark = self.versions.spark
        active_paths = self._paths(self._rows_of)
        stale_paths = (
            path for path in self.versions.folders() if path not in active_paths
        )
        return [path for path in stale_paths if files.list_directory(spark, path)]

    def expire(self) -> None:
        """Delete the superseded directories written by this instance."""
        self.versions.expire(self._rows_of)

    def _piled_up(self) -> list[str]:
        """Select the layers to compact, or return an empty list if no compaction is due.

        Picks the longest run of the newest layers, at least ``FAN_IN`` long, whose oldest layer
        has no more rows than the rest combined.
        """
        layer_names = list(self._rows_of)
        row_counts = list(self._rows_of.values())
        start_indices = range(len(layer_names) - self.FAN_IN + 1)
        return next(
            (
                layer_names[i:]
                for i in start_indices
                if row_counts[i] <= sum(row_counts[i + 1 :])
            ),
            [],
        )

    def _write(self, label: str, df: DataFrame, replacing: Sequence[str]) -> None:
        with self.versions.write(label) as pending, freeing_shuffles(df.sparkSession):
            df.write.parquet(pending.path)
            pending.notes = {
                name: n for name, n in self._rows_of.items() if name not in replacing
            }
            if row_count := self._layers([pending.name]).count():
                pending.notes[pending.name] = row_count
        self._rows_of = pending.notes

    def _paths(self, layer_names: Iterable[str]) -> list[str]:
        return [f"{self.versions.path}/{name}" for name in layer_names]

    def _layers(self, layer_names: Iterable[str]) -> DataFrame:
        return self._reader.parquet(*self._paths(layer_names))
