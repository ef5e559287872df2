"""Read job inputs from Parquet tables or CSV files with headers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartreel.operators.ranking import with_row_number
from cartreel.sources import csv_feeds
from cartreel.sources.csv_feeds import LINEAGE_COLUMNS, CsvDialect
from cartreel.sources.scratch import materialize
from cartreel.sources.tables import read_parquet

CSV_READERS = {
    "purchases": csv_feeds.read_purchases,
    "film_metadata": csv_feeds.read_catalog,
    "film_links": csv_feeds.read_links,
    "ratings": csv_feeds.read_ratings,
    "title_requests": csv_feeds.read_requests,
    "score_pairs": csv_feeds.read_pairs,
    "stop_words": csv_feeds.read_words,
}


@dataclass(frozen=True)
class Csv:
    """A CSV file or directory. A plain path is treated as CSV only if it ends in ``.csv``."""

    path: str
    dialect: CsvDialect = CsvDialect()


InputSource = str | Csv


def read_input(spark: SparkSession, source: InputSource, table_name: str) -> DataFrame:
    """Read ``source`` as the given table. CSV film metadata gets a ``row_no`` in input order."""
    if isinstance(source, str):
        if not source.rstrip("/").endswith(".csv"):
            return read_parquet(spark, source, table_name)
        source = Csv(source)
    df = materialize(CSV_READERS[table_name](spark, source.path, source.dialect))
    if table_name == "film_metadata":
        df = with_row_number(df, LINEAGE_COLUMNS, "row_no")
    return df.drop(*LINEAGE_COLUMNS)
