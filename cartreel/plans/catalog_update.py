"""Catalog update job: propagate edits to the stored catalog, text model and neighbor lists.

Stores are updated in dependency order, and each applies a given batch id exactly once. To resume
an interrupted run, rerun it with the same batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cartreel.operators.neighbors import DEFAULT_NUM_NEIGHBORS
from cartreel.operators.tfidf import Analyzer
from cartreel.plans.catalog_edits import CatalogStore, TextIndex
from cartreel.plans.catalog_inputs import Catalog
from cartreel.plans.search_store import (
    stored_lists,
    stored_neighbor_rows,
    write_search_store,
)
from cartreel.session import run_concurrently
from cartreel.sources.scratch import scratch_scope
from cartreel.sources.versions import VersionLog


class CatalogStores:
    """Catalog, text and neighbor stores in one directory, servable like a neighbor build."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.catalog = CatalogStore(spark, f"{folder}/catalog")
        self.text = TextIndex(spark, f"{folder}/text")
        self.neighbors = VersionLog(spark, f"{folder}/neighbors")

    def build(self, catalog: Catalog, k: int = DEFAULT_NUM_NEIGHBORS) -> None:
        """Initialize any empty stores from an unedited catalog."""
        run_concurrently(
            self.spark,
            lambda: self.catalog.start_from(catalog.metadata),
            lambda: len(self.text.versions) or self.text.build(catalog),
        )
        self._publish_lists("built", k)

    def update(
        self,
        batch_id: str,
        edits: DataFrame,
        links: DataFrame,
        analyzer: Analyzer,
        output_dir: str,
    ) -> DataFrame:
        """Apply an edit batch and return its ``diff_neighbor_lists``, saved under ``output_dir``.

        Every weight depends on the film count, so all neighbor lists are recomputed, but only the
        edited descriptions are analyzed. Reapplying edits is a no-op.
        """
        label = f"edits-{batch_id}"
        reports = VersionLog(self.spark, output_dir)
        if not len(self.neighbors):
            raise FileNotFoundError(
                f"{self.neighbors.path} holds no finished lists to update"
            )
        k = self.neighbors.latest_notes()["k"]
        run_concurrently(
            self.spark,
            lambda: self.catalog.apply(batch_id, edits),
            lambda: self.text.apply(batch_id, edits, links, analyzer),
        )
        self._publish_lists(label, k)
        if label not in reports:
            version_index = self.neighbors.index(label)
            paths = self.neighbors.folders()[version_index - 1 : version_index + 1]
            old, new = (
                stored_neighbor_rows(stored_lists(self.spark, path), k)
                for path in paths
            )
            with reports.write(label) as draft:
                diff_neighbor_lists(old, new).write.parquet(draft.path)
        return self.spark.read.parquet(reports.folders()[reports.index(label)])

    def _publish_lists(self, label: str, k: int) -> None:
        if label not in self.neighbors:
            with scratch_scope(self.spark), self.neighbors.write(label) as draft:
                write_search_store(self.text.model(), k, draft.path)
                draft.notes = {"k": k}


def diff_neighbor_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two ``explode_neighbors`` outputs, returning each pair's old and new rank and score.

    The neighbor's ``status`` is ``entered``, ``left``, ``moved`` or ``stayed``.
    """
    join_keys = ["catalog_id", "neighbor_id"]
    old, new = (
        df.selectExpr(*join_keys, f"rank as {prefix}_rank", f"score as {prefix}_score")
        for prefix, df in (("old", old), ("new", new))
    )
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    status = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(old_rank != new_rank, "moved")
        .otherwise("stayed")
    )
    return old.join(new, join_keys, "full").withColumn("status", status)
