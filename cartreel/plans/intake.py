"""Incremental ingestion: load each new CSV file exactly once and record it in a ledger.

A load writes its accepted records, quarantined records and ledger rows as one version, which is
committed only when all three are complete. Files are identified by path and must not change after
delivery.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cartreel.plans.ingest import load_csv
from cartreel.session import run_concurrently, get_parallelism, clone_session
from cartreel.sources.csv_feeds import list_files
from cartreel.sources.files import has_visible_entries, list_directory
from cartreel.sources.inputs import Csv
from cartreel.sources.scratch import materialize, scratch_scope
from cartreel.sources.versions import VersionLog

_LEDGER = (
    "source_file string, records bigint, loaded bigint, quarantined bigint, "
    "first_date date, last_date date"
)

# Spark readers take an explicit list of paths, so a larger backlog is split into several loads.
FILES_PER_LOAD = 10_000

# By default, Spark launches one file listing task per path every time a reader is opened.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class FeedIngestor:
    """Ingest CSV feeds into typed tables and a file ledger under ``output_dir``.

    ``feeds`` maps each table name to its CSV source: the landing directory, the date formats and
    whether multiline fields are allowed.
    """

    def __init__(
        self, spark: SparkSession, feeds: Mapping[str, Csv], output_dir: str
    ) -> None:
        self.spark = spark
        self.feeds = feeds
        self.output_dir = output_dir

    def run(self) -> DataFrame:
        """Load the files that are not yet in the ledger and return the full ledger."""
        with scratch_scope(self.spark):
            run_concurrently(
                self.spark, *(partial(self._load_new, table) for table in self.feeds)
            )
        return self.ledger()

    def ledger(self) -> DataFrame:
        """Return one row per loaded file, including empty files, with its target ``table``."""
        ledgers = (
            self._ledger(table).withColumn("table", lit(table)) for table in self.feeds
        )
        return reduce(DataFrame.unionByName, ledgers)

    def records(self, table: str, status: str = "accepted") -> DataFrame:
        """Return the ``accepted`` or ``quarantined`` records of a table."""
        roots = [f"{load_dir}/records" for load_dir in self._loads(table).folders()]
        partition = f"status={status}"
        paths = [
            f"{root}/{partition}"
            for root in roots
            if partition in list_directory(self.spark, root)
        ]
        reader = (
            self.spark.read if paths else self.spark.read.schema("source_file string")
        )
        return reader.parquet(*paths)

    def verify(self) -> None:
        """Reconcile each file's stored record counts with the ledger and raise on a mismatch."""
        counts = [self.ledger().select("source_file", "loaded", "quarantined")]
        for table in self.feeds:
            counts.append(self.records(table).selectExpr("source_file", "-1", "0"))
            counts.append(
                self.records(table, "quarantined").selectExpr("source_file", "0", "-1")
            )
        count_diffs = reduce(DataFrame.union, counts).groupBy("source_file").sum()
        if mismatch := count_diffs.filter(
            "`sum(loaded)` != 0 or `sum(quarantined)` != 0"
        ).first():
            raise RuntimeError(
                f"The stored records of {mismatch.source_file} differ from the ledger"
            )

    def _loads(self, table: str) -> VersionLog:
        return VersionLog(self.spark, f"{self.output_dir}/{table}")

    def _ledger(self, table: str) -> DataFrame:
        paths = [f"{load_dir}/ledger" for load_dir in self._loads(table).folders()]
        return self.spark.read.schema(_LEDGER).parquet(*paths)

    def _load_new(self, table: str) -> None:
        feed = self.feeds[table]
        load_log = self._loads(table)
        spark = clone_session(
            self.spark, {_LISTING_TASKS: str(get_parallelism(self.spark))}
        )
        has_more = has_visible_entries(spark, feed.path)
        while has_more:
            source_files = list_files(spark, feed.path)
            pending_files = source_files.join(
                self._ledger(table), "source_file", "left_anti"
            )
            batch = materialize(
                pending_files.orderBy("source_file").limit(FILES_PER_LOAD)
            )
            paths = [
                re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path) for file in batch.collect()
            ]
            if paths:
                with load_log.write(f"load-{len(load_log)}") as staged:
                    records_dir = f"{staged.path}/records"
                    records = load_csv(spark, paths, table, records_dir, feed.dialect)
                    _ledger_rows(batch, records).write.parquet(f"{staged.path}/ledger")
            has_more = len(paths) == FILES_PER_LOAD


def _ledger_rows(files: DataFrame, records: DataFrame) -> DataFrame:
    is_valid = col("usable")
    date_col = (
        col("purchase_date")
        if "purchase_date" in records.columns
        else lit(None).cast("date")
    )
    file_stats = records.groupBy("source_file").agg(
        count("*").alias("records"),
        count_if(is_valid).alias("loaded"),
        count_if(~is_valid).alias("quarantined"),
        F.min(when(is_valid, date_col)).alias("first_date"),
        F.max(when(is_valid, date_col)).alias("last_date"),
    )
    return files.select("source_file").join(file_stats, "source_file", "left").fillna(0)
