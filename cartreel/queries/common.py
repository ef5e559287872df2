"""Shared constants and helpers for the built-in queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from cartreel.operators.catalog import film_ratings, id_map
from cartreel.operators.rating_model import filter_valid_ratings
from cartreel.plans.catalog_inputs import Catalog, CatalogInputs
from cartreel.sources.files import list_directory
from cartreel.sources.scratch import new_scratch_path
from cartreel.sources.tables import read_table, table_path

# Holdout queries train on data before this date and are evaluated on the rest.
HOLDOUT_START = "2024-10-01"

# Minimum confidence for an association rule to be considered actionable.
ACTIONABLE_CONFIDENCE = 0.05


def is_before_holdout(column: str) -> Column:
    return col(column) < lit(HOLDOUT_START).cast("timestamp_ntz")


def catalog_inputs(data_dir: str) -> CatalogInputs:
    table_names = ("film_metadata", "film_links", "stop_words")
    return CatalogInputs(*(table_path(data_dir, name) for name in table_names))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return catalog_inputs(data_dir).read(spark)


def read_film_ratings(
    spark: SparkSession, data_dir: str, films: DataFrame
) -> DataFrame:
    """Read the valid ratings of the linked ``films``, each with its ``catalog_id``."""
    id_mapping = id_map(read_table(spark, data_dir, "film_links"), films)
    return film_ratings(
        filter_valid_ratings(read_table(spark, data_dir, "ratings")), id_mapping
    )


def periods(df: DataFrame, time_col: str, unit: str) -> list[tuple[str, DataFrame]]:
    """Split ``df`` by ``month`` or ``quarter`` of the non-null ``time_col``, oldest first.

    Each period is labeled with its start date. The data is written once, partitioned by period, so
    that reading one period does not scan the others.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "periods")
    df.withColumn("period", trunc(time_col, unit)).write.partitionBy("period").parquet(
        path
    )
    return [
        (
            name.removeprefix("period="),
            spark.read.schema(df.schema).parquet(f"{path}/{name}"),
        )
        for name in list_directory(spark, path)
    ]
