"""Ingest delivered files into typed tables, quarantining invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, expr, when

from cartreel.operators.catalog import clean_films, malformed_rows
from cartreel.operators.joins import repartition_if_small
from cartreel.session import run_concurrently
from cartreel.sources.csv_feeds import CsvDialect, Path, with_record_numbers
from cartreel.sources.inputs import CSV_READERS
from cartreel.sources.scratch import scratch_scope, store

# Columns that must be non-null for a record to be valid, by table.
REQUIRED_COLUMNS = {
    "purchases": ("member_id", "purchase_date", "item"),
    "film_metadata": ("catalog_id",),
    "film_links": ("item_id", "catalog_id"),
    "ratings": ("user_id", "item_id", "rating"),
}


def write_delivery_files(deliveries: DataFrame, folder: str) -> None:
    """Write each ``body`` to a separate file under ``folder/file_id=N``, from the executors."""
    bodies = repartition_if_small(deliveries.select("file_id", "body"), "file_id")
    bodies.write.mode("append").partitionBy("file_id").text(folder)


def load_csv(
    spark: SparkSession,
    path: Path,
    table: str,
    output_dir: str,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Parse CSV files once into ``status=accepted`` and ``status=quarantined`` partitions.

    ``output_dir`` must be a new directory. Returns all written records with their
    ``LINEAGE_COLUMNS`` and a ``usable`` flag.
    """
    is_valid = expr(
        " and ".join(f"{column} is not null" for column in REQUIRED_COLUMNS[table])
    )
    with scratch_scope(spark):
        status = when(is_valid, "accepted").otherwise("quarantined")
        records = CSV_READERS[table](spark, path, dialect).withColumn("status", status)
        records.write.partitionBy("status").parquet(output_dir)
    stored = spark.read.schema(records.schema).parquet(output_dir)
    return stored.withColumn("usable", col("status") == "accepted").drop("status")


def build_rejection_report(records: DataFrame, table: str) -> DataFrame:
    """List each quarantined record's file, record number and ``missing`` columns for the sender."""
    null_checks = (
        when(col(column).isNull(), column) for column in REQUIRED_COLUMNS[table]
    )
    quarantined = with_record_numbers(records).filter("not usable")
    missing_columns = array_compact(array(*null_checks)).alias("missing")
    return quarantined.select("source_file", "source_record", missing_columns)


def write_clean_catalog(metadata: DataFrame, output_dir: str) -> DataFrame:
    """Write the cleaned ``films`` and a ``quarantine`` of rows without an id; return the films."""
    films, _ = run_concurrently(
        metadata.sparkSession,
        lambda: store(clean_films(metadata), f"{output_dir}/films"),
        lambda: store(malformed_rows(metadata), f"{output_dir}/quarantine"),
    )
    return films
