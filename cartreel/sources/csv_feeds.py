"""Typed readers for input CSV files whose columns may appear in any order.

Spark's CSV reader binds columns by position. Each file's header is therefore read into a layouts
table and joined to the file's records, so a single scan handles every column order.

The line separator is always LF, because with CRLF the parser would rewrite line breaks inside
fields. Files are then handled according to their line endings. LF files need no extra work. For
CRLF files, the trailing CR is stripped from an unquoted last field. Rare cases that Spark's parser
cannot handle, such as a CRLF file with a quoted field ending in CR, fall back to Python's parser.
Huge files with only single-line records are split across tasks. Every file is parsed once.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, dropwhile, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    get,
    left,
    length,
    lit,
    nullif,
    when,
)

from cartreel.functions.parsing import DATE_FORMATS, parse_date, safe_double, safe_int
from cartreel.operators.joins import lookup
from cartreel.sources.csv_layouts import (
    Path,
    build_file_filter,
    detect_file_layouts,
    read_lines_by_file,
)
from cartreel.sources.scratch import materialize

CATALOG_TEXT_COLUMNS = ("title", "overview", "tagline", "genres", "release_date")
_VOTE_COLUMNS = ("vote_count", "vote_average")

# The source feed of each table, and the mapping from table columns to CSV header names.
FEED_BY_TABLE = {
    "purchases": "purchases",
    "film_metadata": "metadata",
    "film_links": "links",
    "ratings": "ratings",
}
HEADERS = {
    "purchases": {
        "member_id": "Member_number",
        "purchase_date": "Date",
        "item": "itemDescription",
    },
    "film_metadata": {"catalog_id": "id"}
    | {name: name for name in CATALOG_TEXT_COLUMNS + _VOTE_COLUMNS},
    "film_links": {"item_id": "movieId", "catalog_id": "tmdbId"},
    "ratings": {"user_id": "userId", "item_id": "movieId", "rating": "rating"},
}

# Record-level lineage. Sorting by these columns restores the original input order.
LINEAGE_COLUMNS = ("source_file", "source_offset", "source_position")


@dataclass(frozen=True)
class CsvDialect:
    """Format options for input CSV files.

    A file with line breaks inside fields must be read by a single task. Disable ``multiline`` for
    feeds that have none, so files can be split without first being scanned for them.
    """

    null_values: tuple[str, ...] = ("", "NA")
    date_formats: tuple[str, ...] = DATE_FORMATS
    multiline: bool = True


def list_files(spark: SparkSession, path: Path) -> DataFrame:
    """Return each input file's ``path`` and the ``source_file`` URI used in its records."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select("path", col("_metadata.file_path").alias("source_file"))


def read_fields(
    spark: SparkSession,
    path: Path,
    names: Sequence[str],
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read the named fields as strings (null if missing), along with ``LINEAGE_COLUMNS``."""
    layouts_df = detect_file_layouts(spark, path, names, dialect.multiline)
    needs_python = (col("quoted_cr") | (col("lead") > 0)) & dialect.multiline
    mode_col = (
        when(needs_python, "python").when(col("splittable"), "lines").otherwise("whole")
    )
    num_fields, modes = layouts_df.agg(
        F.max(array_max("positions")), collect_set(mode_col)
    ).first()

    def read_with_mode(mode: str) -> DataFrame:
        file_filter = (
            build_file_filter(layouts_df, mode_col == mode)
            if len(modes) > 1
            else lit(True)
        )
        if mode == "python":
            lines_df = read_lines_by_file(spark, path, file_filter)
            strip_cr = lit(False)
            records_df = materialize(
                _parse_records_in_python(lines_df, num_fields), spark
            )
        else:
            records_df = _parse_records(
                spark, path, file_filter, num_fields or 1, multiline=mode == "whole"
            )
            strip_cr = col("crlf") | (not dialect.multiline)
        field_indices = (col("positions")[index] - 1 for index in range(len(names)))
        field_cols = (
            get("fields", index).alias(name)
            for name, index in zip(names, field_indices)
        )
        return (
            lookup(records_df, layouts_df, ["source_file"], "left")
            .select(*LINEAGE_COLUMNS, strip_cr.alias("_stray_cr"), *field_cols)
            .withColumns({name: _strip_trailing_cr(col(name)) for name in names})
            .withColumns(
                {n: when(~col(n).isin(*dialect.null_values), col(n)) for n in names}
            )
            .drop("_stray_cr")
        )

    return reduce(DataFrame.union, map(read_with_mode, sorted(modes) or ["whole"]))


def with_record_numbers(df: DataFrame) -> DataFrame:
    """Add ``source_record``, the 1-based record number within each file.

    The input must be materialized and contain every record of its files. Positions are contiguous
    within each file split, so only the splits need sorting.
    """
    split_keys = LINEAGE_COLUMNS[:2]
    position = col("source_position")
    count = col("n")
    splits_df = df.groupBy(*split_keys).agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    prior_count = (
        F.sum(count).over(Window.partitionBy("source_file").orderBy("source_offset"))
        - count
    )
    offsets_df = materialize(
        splits_df.select(*split_keys, (prior_count + 1 - col("first")).alias("shift"))
    )
    numbered_df = lookup(df, offsets_df, split_keys).withColumn(
        "source_record", position + col("shift")
    )
    return numbered_df.drop("shift", *LINEAGE_COLUMNS[1:])


def _parse_records(
    spark: SparkSession,
    path: Path,
    file_filter: Column,
    num_fields: int,
    multiline: bool,
) -> DataFrame:
    """Parse matching files into ``LINEAGE_COLUMNS`` and an array of the leading ``fields``."""
    # Leave the last declared column unread: with a pruned schema the parser pads short records
    # instead of sending each through its much slower malformed-record path.
    *columns, unused_column = (f"c{index}" for index in range(num_fields + 2))
    is_blank_line = col("c0").eqNullSafe("\r") & coalesce(*columns[1:]).isNull()
    return (
        spark.read.schema(
            ", ".join(f"{column} string" for column in [*columns, unused_column])
        )
        .csv(path, header=True, multiLine=multiline, escape='"', lineSep="\n")
        .filter(file_filter & ~is_blank_line)
        .selectExpr(
            "_metadata.file_path as source_file",
            "_metadata.file_block_start as source_offset",
            "monotonically_increasing_id() as source_position",
            f"array({', '.join(columns)}) as fields",
        )
    )


def _parse_records_in_python(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Parse ``read_lines_by_file`` output in Python, with the same schema as ``_parse_records``."""

    def to_text_stream(batch: pa.RecordBatch) -> io.StringIO:
        data = b"\n".join([*batch["line"].to_pylist(), b""])
        return io.StringIO(data.decode(errors="replace"), newline="")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for file, file_batches in groupby(
            batches, lambda batch: batch["source_file"][0]
        ):
            rows = filter(
                None, csv.reader(chain.from_iterable(map(to_text_stream, file_batches)))
            )
            records = islice(
                dropwhile(lambda row: ",".join(row).isspace(), rows), 1, None
            )
            for chunk in batched(enumerate(records), 10_000):
                fields = [
                    [value or None for value in record[:num_fields]]
                    for _, record in chunk
                ]
                lineage = (
                    pa.repeat(file, len(fields)),
                    [0] * len(fields),
                    [n for n, _ in chunk],
                )
                columns = [*lineage, pa.array(fields, pa.list_(pa.string()))]
                yield pa.record_batch(columns, [*LINEAGE_COLUMNS, "fields"])

    schema = "source_file string, source_offset long, source_position long, fields array<string>"
    return lines_df.withColumn("line", col("line").cast("binary")).mapInArrow(
        parse_batches, schema
    )


def _strip_trailing_cr(text: Column) -> Column:
    stripped = nullif(left(text, length(text) - 1), lit(""))
    return when(col("_stray_cr") & text.endswith("\r"), stripped).otherwise(text)


def _read_feed(
    spark: SparkSession, path: Path, table: str, dialect: CsvDialect
) -> DataFrame:
    """Read a table's feed as strings, renaming CSV headers to the table's column names."""
    header_map = HEADERS[table]
    return read_fields(spark, path, list(header_map.values()), dialect).toDF(
        *LINEAGE_COLUMNS, *header_map
    )


def _cast_to_integers(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: safe_int(col(name)) for name in names})


def read_purchases(
    spark: SparkSession, path: Path, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read purchases as ``member_id, purchase_date, item``. Item names are not trimmed."""
    df = _cast_to_integers(_read_feed(spark, path, "purchases", dialect), "member_id")
    purchase_date = parse_date(col("purchase_date"), dialect.date_formats)
    return df.withColumn("purchase_date", purchase_date)


def read_catalog(
    spark: SparkSession, path: Path, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read film metadata, leaving text as is. ``catalog_id`` is null if ``id_text`` is invalid."""
    return _read_feed(spark, path, "film_metadata", dialect).select(
        *LINEAGE_COLUMNS,
        col("catalog_id").alias("id_text"),
        safe_int(col("catalog_id")).alias("catalog_id"),
        *CATALOG_TEXT_COLUMNS,
        *(safe_double(col(name)).alias(name) for name in _VOTE_COLUMNS),
    )


def read_links(
    spark: SparkSession, path: Path, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read the mapping from the ratings ``item_id`` to the film ``catalog_id``."""
    return _cast_to_integers(
        _read_feed(spark, path, "film_links", dialect), "item_id", "catalog_id"
    )


def read_ratings(
    spark: SparkSession, path: Path, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read ratings as ``user_id, item_id, rating``."""
    df = _cast_to_integers(
        _read_feed(spark, path, "ratings", dialect), "user_id", "item_id"
    )
    return df.withColumn("rating", safe_double(col("rating")))


def read_requests(
    spark: SparkSession, path: Path, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read recommendation requests as ``request_id, user_id, title``."""
    return read_fields(spark, path, ["request_id", "user_id", "title"], dialect).select(
        *LINEAGE_COLUMNS,
        safe_int(col("request_id")).alias("request_id"),
        safe_int(col("user_id")).alias("user_id"),
        "title",
    )


def read_pairs(
    spark: SparkSession, path: Path, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read the ``user_id, item_id`` pairs to score."""
    id_columns = ["user_id", "item_id"]
    return _cast_to_integers(read_fields(spark, path, id_columns, dialect), *id_columns)


def read_words(
    spark: SparkSession, path: Path, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read a word list with a single ``word`` column."""
    return read_fields(spark, path, ["word"], dialect)
