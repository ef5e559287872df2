"""Input table schemas and Parquet readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "purchases": "member_id bigint, purchase_date string, item string, received_at timestamp_ntz",
    "film_metadata": (
        "row_no bigint, catalog_id string, title string, overview string, tagline string, "
        "genres string, release_date string, vote_count double, vote_average double"
    ),
    "film_links": "item_id bigint, catalog_id string",
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz",
    "title_requests": "request_id bigint, user_id bigint, title string, requested_at timestamp_ntz",
    "score_pairs": "user_id bigint, item_id bigint",
    "film_edits": (
        "edit_id bigint, catalog_id string, title string, overview string, tagline string, "
        "removed boolean, edited_at timestamp_ntz"
    ),
    "csv_files": "file_id bigint, feed string, body string",
    "stop_words": "word string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table within ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)
