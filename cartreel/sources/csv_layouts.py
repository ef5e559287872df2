"""Detect the layout of each input CSV file using only Spark's readers.

Small files are read in full, which costs no more than opening them. Each large file gets its own
task, which stops at the end of the header. This works on any Hadoop-compatible storage, including
compressed files, and locates the columns without scanning the records.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    when,
)

from cartreel.functions.parsing import evaluate_once
from cartreel.functions.text import to_sql_literals
from cartreel.operators.joins import estimate_size_bytes
from cartreel.session import clone_session
from cartreel.sources.scratch import materialize

# A file, a directory, a glob pattern, or a list of those.
Path = str | list[str]

SMALL_FILE_BYTES = 1 << 20

# Minimum size at which it is worth checking whether a file can be split across tasks.
HUGE_FILE_BYTES = 128 << 20

# Number of lines to read from a large file whose first line is blank or ends inside quotes.
_LONG_HEAD_LINES = 256

# A very large partition size with an equal open cost stops Spark from splitting or combining files.
_TASK_PER_FILE = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"),
    str(1 << 40),
)

_BLANK_LINES = r"\A\x{FEFF}?(?:\s*\n)?"
_HEADER = _BLANK_LINES + r'((?:[^"\n]++|(?<![^,\n\x{FEFF}])(?:"[^"]*+")++|")*+)'
_FIELD = r'((?:"[^"]*+")++|[^,]*+),'
_WHOLE_RECORD = r'\A(?:(?:(?:"[^"]*+")++|[^",]*+)(?:,|\r?\z))*+\z'
_CR_BEFORE_QUOTE = '\r"'


def detect_file_layouts(
    spark: SparkSession, path: Path, names: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Return a materialized table with one layout row per non-empty ``source_file``.

    ``positions`` holds the 1-based header position of each name, or 0 if it is missing. ``crlf``
    indicates whether the header ends in CRLF. ``lead`` counts the whitespace-only lines before the
    header, such as the CR of an empty CRLF line. ``quoted_cr`` flags CRLF files in which a quoted
    field may end in CR, and ``splittable`` flags huge files with only single-line records. When
    ``multiline`` is enabled, these last two flags require a scan of the lines.
    """
    files_df = spark.read.text(path, wholetext=True)
    small_df = files_df.filter(~_is_large_file()).select(
        *_file_metadata_columns(), col("value").alias("head")
    )
    layouts_df = materialize(_infer_layouts(small_df, names, multiline))
    if (layouts_df.agg(F.sum("size")).first()[0] or 0) == estimate_size_bytes(files_df):
        return layouts_df
    large_df = materialize(
        _infer_layouts(_read_large_file_heads(spark, path), names, multiline)
    )
    return materialize(
        layouts_df.unionByName(
            _scan_large_file_layouts(spark, path, large_df) if multiline else large_df
        )
    )


def build_file_filter(layouts_df: DataFrame, condition: Column) -> Column:
    """Build a predicate that prunes files not matching ``condition`` from any scan of these files.

    The predicate lists either the matching or the non-matching files, whichever are fewer.
    Collecting them is safe because Spark's own file listing already holds every path.
    """
    num_files, num_matching = layouts_df.agg(F.count("*"), count_if(condition)).first()
    if num_matching in (0, num_files):
        return lit(num_matching > 0)
    use_include_list = 2 * num_matching <= num_files
    file_paths = (
        layouts_df.filter(condition == use_include_list)
        .select("source_file")
        .toArrow()["source_file"]
    )
    return _file_path_in(file_paths.to_pylist()) == use_include_list


def read_lines_by_file(spark: SparkSession, path: Path, files: Column) -> DataFrame:
    """Read files matching the ``files`` filter as ``source_file, size, line``, one task per file.

    CR characters are preserved. The result belongs to a cloned session, so materialize it before
    combining it with other DataFrames.
    """
    lines_df = (
        clone_session(spark, _TASK_PER_FILE).read.text(path, lineSep="\n").filter(files)
    )
    return lines_df.select(*_file_metadata_columns(), col("value").alias("line"))


def _file_metadata_columns() -> list[Column]:
    return [
        expr("_metadata.file_path as source_file"),
        expr("_metadata.file_size as size"),
    ]


def _file_path_in(files: Iterable[str]) -> Column:
    return expr(f"_metadata.file_path in ({to_sql_literals(files)})")


def _is_large_file() -> Column:
    return col("_metadata.file_size") > SMALL_FILE_BYTES


def _read_large_file_heads(spark: SparkSession, path: Path) -> DataFrame:
    """Return ``source_file, size, head`` per large file; ``head`` includes the full header."""
    heads = _read_first_lines(read_lines_by_file(spark, path, _is_large_file()), 1)
    files_to_reread = [
        file
        for (file, _), head in heads.items()
        if head.isspace() or head.count('"') % 2
    ]
    if files_to_reread:
        heads |= _read_first_lines(
            read_lines_by_file(spark, path, _file_path_in(files_to_reread)),
            _LONG_HEAD_LINES,
        )
    rows = [(*file_key, head) for file_key, head in heads.items()]
    return spark.createDataFrame(rows, "source_file string, size bigint, head string")


def _scan_large_file_layouts(
    spark: SparkSession, path: Path, large: DataFrame
) -> DataFrame:
    """Set ``quoted_cr`` and ``splittable`` for large files by scanning their lines in parallel."""
    line = col("value")
    is_huge = col("size") >= HUGE_FILE_BYTES
    file_filter = _is_large_file() & build_file_filter(large, col("crlf") | is_huge)
    # Spark's single-line parser would skip a whitespace-only line, which counts as a record.
    is_whitespace = (F.ascii(line) <= ord(" ")) & line.rlike(
        r"\A(?!\r?\z)[\x00-\x20]*\z"
    )
    needs_multiline = is_whitespace | (line.contains('"') & ~line.rlike(_WHOLE_RECORD))
    flags_df = (
        spark.read.text(path, lineSep="\n")
        .filter(file_filter)
        .select(*_file_metadata_columns(), "value")
        .select(
            "source_file", line.contains(_CR_BEFORE_QUOTE), is_huge & needs_multiline
        )
        .toDF("source_file", "has_cr", "is_odd")
        .filter("has_cr or is_odd")
        .groupBy("source_file")
        .agg(expr("bool_or(has_cr) as has_cr"), expr("bool_or(is_odd) as is_odd"))
    )
    flag_cols = {
        "quoted_cr": expr("crlf and has_cr"),
        "splittable": is_huge & ~col("is_odd"),
    }
    flagged_df = (
        large.join(flags_df, "source_file", "left").fillna(False).withColumns(flag_cols)
    )
    return flagged_df.select(*large.columns)


def _read_first_lines(lines_df: DataFrame, count: int) -> dict[tuple[str, int], str]:
    """Return the first ``count`` lines of each file, keyed by file path and size.

    A limit stops every task after ``count`` rows but returns only one task's rows, so an
    ``Observation`` collects the rows upstream of the limit.
    """
    observation = Observation()
    numbered_df = lines_df.select(monotonically_increasing_id(), "*")
    observed_df = numbered_df.observe(
        observation, collect_set(struct("*")).alias("lines")
    )
    observed_df.limit(count).select().write.format("noop").mode("append").save()
    heads = {}
    for _, file, size, line in sorted(observation.get["lines"]):
        heads[file, size] = f"{heads.get((file, size), '')}{line}\n"
    return heads


def _infer_layouts(
    heads_df: DataFrame, names: Sequence[str], multiline: bool
) -> DataFrame:
    def unquote_field(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.rlike(r'(?s)\A".*"\z'), unescaped).otherwise(field)

    header, head = col("header"), col("head")
    fields = concat(regexp_replace(header, r"\r\z", ""), lit(","))
    header_names = transform(regexp_extract_all(fields, lit(_FIELD), 1), unquote_field)
    num_leading_lines = regexp_count(
        regexp_extract(head, _BLANK_LINES, 0), lit(r"[^\n]\n")
    )
    is_crlf = header.endswith("\r")
    return (
        heads_df.withColumn("header", evaluate_once(regexp_extract(head, _HEADER, 1)))
        .withColumn("names", evaluate_once(header_names))
        .select(
            "source_file",
            "size",
            array(*(array_position("names", n).cast("int") for n in names)).alias(
                "positions"
            ),
            is_crlf.alias("crlf"),
            num_leading_lines.alias("lead"),
            (is_crlf & head.contains(_CR_BEFORE_QUOTE) & multiline).alias("quoted_cr"),
            lit(not multiline).alias("splittable"),
        )
    )
