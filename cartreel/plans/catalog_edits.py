"""Apply incremental edits to the stored catalog and text model.

The latest edit per film wins, regardless of arrival order. Winning edits are persisted, including
tombstones for deletes, so a late-arriving older edit cannot overwrite or restore a film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from cartreel.operators.catalog import (
    EDITABLE_COLUMNS,
    clean_films,
    with_description,
    drop_malformed,
    primary_items,
    filter_linked_films,
    winning_edits,
)
from cartreel.operators.tfidf import Analyzer, TextModel
from cartreel.plans.catalog_inputs import Catalog
from cartreel.sources.scratch import materialize, scratch_scope, store
from cartreel.sources.versions import LayeredTable, VersionLog

EDIT_SCHEMA = (
    "catalog_id bigint, title string, overview string, tagline string, removed boolean, "
    "edit_id bigint, edited_at timestamp_ntz"
)

# Films inserted by an edit have no source row number, so they sort after all source films.
_APPENDED_ROW_NO = 2**63 - 1


class CatalogStore:
    """Stores the catalog's text columns. Each edit batch writes only the affected films."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = LayeredTable(
            spark, path, EDIT_SCHEMA, ["catalog_id"], winning_edits
        )

    def start_from(self, metadata: DataFrame) -> bool:
        """Seed the table with the cleaned films, as baseline edits that any real edit overrides."""
        films = clean_films(metadata).selectExpr(
            "catalog_id",
            *EDITABLE_COLUMNS,
            "false as removed",
            "bigint(null) as edit_id",
            "cast(null as timestamp_ntz) as edited_at",
        )
        return self.table.merge("start", films)

    def apply(self, batch_id: str, edits: DataFrame) -> bool:
        """Upsert and delete films. Return False if the batch was already applied."""
        return self.table.merge(
            f"edits-{batch_id}", winning_edits(drop_malformed(edits))
        )

    def films(self) -> DataFrame:
        """Return the current films. ``edit_id`` is null for films that were never edited."""
        return (
            self.table.read()
            .filter("not removed")
            .select("catalog_id", *EDITABLE_COLUMNS, "edit_id")
        )


class TextIndex:
    """A versioned text model. Each version records the winning edits applied to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.versions = VersionLog(spark, path)

    def model(self) -> TextModel:
        return TextModel.load(self.spark, self.versions.latest())

    def build(self, catalog: Catalog) -> TextModel:
        """Fit and publish the initial model from an unedited catalog."""
        with scratch_scope(self.spark), self.versions.write("built") as draft:
            catalog.text_model(draft.path)
        return self.model()

    def apply(
        self, batch_id: str, edits: DataFrame, links: DataFrame, analyzer: Analyzer
    ) -> TextModel:
        """Apply an edit batch and publish a new version, analyzing only the edited descriptions.

        Edited films are upserted if they are linked. Deleted and unlinked films are dropped.
        """
        label = f"edits-{batch_id}"
        if label in self.versions:
            return self.model()
        model = self.model()
        applied_edits = self._applied_edits()
        with scratch_scope(self.spark), self.versions.write(label) as draft:
            latest_edits = winning_edits(
                applied_edits.unionByName(drop_malformed(edits))
            )
            latest_edits = store(latest_edits, f"{draft.path}/edits")
            new_edits = materialize(
                latest_edits.join(applied_edits, ["catalog_id", "edit_id"], "left_anti")
            )
            unlinked_films = model.films.join(
                primary_items(links), "catalog_id", "left_anti"
            )
            stale_ids = new_edits.select("catalog_id").union(
                unlinked_films.select("catalog_id")
            )
            # Read the first version so that a deleted and restored film keeps its original row_no.
            original_films = TextModel.load(
                self.spark, self.versions.folders()[0]
            ).films
            model.revise(
                stale_ids,
                _apply_film_edits(new_edits, original_films, links),
                analyzer,
                draft.path,
            )
            draft.notes = {"edited": True}
        return self.model()

    def _applied_edits(self) -> DataFrame:
        has_edits = self.versions.latest_notes().get("edited")
        paths = [f"{self.versions.latest()}/edits"] if has_edits else []
        return self.spark.read.schema(EDIT_SCHEMA).parquet(*paths)


def _apply_film_edits(
    edits: DataFrame, films: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the edited, linked films with their new text and original row number and votes."""
    edited_texts = with_description(
        edits.filter("not removed").select("catalog_id", *EDITABLE_COLUMNS)
    )
    original_attributes = films.drop("item_id", "title", "description")
    return (
        filter_linked_films(edited_texts, links)
        .join(original_attributes, "catalog_id", "left")
        .withColumn("row_no", coalesce("row_no", lit(_APPENDED_ROW_NO)))
        .select(*films.columns)
    )
