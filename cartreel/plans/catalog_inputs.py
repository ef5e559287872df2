"""Catalog inputs shared by all film jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartreel.operators.catalog import linked_films
from cartreel.operators.tfidf import Analyzer, TextModel
from cartreel.sources.inputs import InputSource, read_input


@dataclass(frozen=True)
class Catalog:
    """Raw film metadata, the id crosswalk, and the text analyzer for descriptions."""

    metadata: DataFrame
    links: DataFrame
    analyzer: Analyzer
    min_doc_freq: int = 0

    def films(self) -> DataFrame:
        return linked_films(self.metadata, self.links)

    def text_model(self, folder: str | None = None) -> TextModel:
        """Fit the text model on linked films only, since unlinked films would alter every weight.

        The full model is saved to ``folder``, even if rare terms are pruned from the returned one.
        """
        return TextModel.fit(self.films(), self.analyzer, folder).pruned(
            self.min_doc_freq
        )


@dataclass(frozen=True)
class CatalogInputs:
    """Input sources for a catalog. ``stop_words`` defaults to Spark's English list.

    Similarity uses only terms that appear in at least ``min_doc_freq`` descriptions.
    """

    metadata: InputSource
    links: InputSource
    stop_words: InputSource | None = None
    min_doc_freq: int = 0

    def analyzer(self, spark: SparkSession) -> Analyzer:
        stop_words = (
            read_input(spark, self.stop_words, "stop_words")
            if self.stop_words
            else None
        )
        return Analyzer(stop_words)

    def read(self, spark: SparkSession) -> Catalog:
        return Catalog(
            read_input(spark, self.metadata, "film_metadata"),
            read_input(spark, self.links, "film_links"),
            self.analyzer(spark),
            self.min_doc_freq,
        )
