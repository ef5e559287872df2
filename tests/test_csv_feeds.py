"""Tests for large synthetic feeds with mixed line endings, checked against Python's csv module."""

import csv
import gzip
import io
import random

import pytest
from cartreel.session import clone_session
from cartreel.sources import csv_layouts
from cartreel.sources.csv_feeds import (
    CsvDialect,
    read_fields,
    read_links,
    read_ratings,
    with_record_numbers,
)
from cartreel.sources.scratch import materialize
from tests.support import assert_same_rows, tuples

FIELD_VALUES = [
    "milk",
    " tea ",
    "tea\r",
    "\r",
    'a,"b"',
    "a\r\nb",
    "a\nb",
    '\r"',
    "é\\",
    "",
    "NA",
]


def make_csv_text(header, rows, line_ending):
    """Serialize rows as CSV, quoting all line breaks (csv only quotes those in its line terminator)."""
    lines = []
    for row in [header, *rows]:
        csv.writer(buffer := io.StringIO()).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_ending)
    return "".join(lines)


def parse_with_csv_module(csv_text, columns):
    records = csv.DictReader(io.StringIO(csv_text, newline=""))
    return [
        tuple(None if r.get(c) in ("", "NA") else r.get(c) for c in columns)
        for r in records
    ]


def make_mixed_layout_files(header, make_row, count=40, largest=100_000):
    """Generate CSV texts with LF or CRLF endings and random column order. The first two are large."""
    rng, csv_texts = random.Random(0), []
    for file_index in range(count):
        column_order = rng.sample(range(len(header)), len(header))
        values = FIELD_VALUES if file_index % 3 else FIELD_VALUES[:2]
        rows = [
            make_row(i, rng.choice(values))
            for i in range(largest if file_index < 2 else 40)
        ]
        header_and_rows = [
            [row[index] for index in column_order] for row in [header, *rows]
        ]
        csv_texts.append(
            make_csv_text(
                header_and_rows[0], header_and_rows[1:], "\r\n"[1 - file_index % 2 :]
            )
        )
    return csv_texts


def test_mixed_layout_files_preserve_values_and_record_numbers(spark, tmp_path):
    csv_texts = make_mixed_layout_files(
        ["a", "b", "c"], lambda i, text: [i, text, text], largest=70_000
    )
    csv_texts += [
        'c,"x\ny",a\r\n1,,"2"\r\n\r\n"\r"\r\n3,4\n5,,6,7\r\n',
        'b\r\n"\r"\r\n\r\n \r\nx',
    ]
    expected = []
    for file_index, csv_text in enumerate(csv_texts):
        (tmp_path / f"{file_index} it's.csv").write_bytes(csv_text.encode())
        expected += [
            (file_index, i, *row)
            for i, row in enumerate(parse_with_csv_module(csv_text, "abc"), 1)
        ]
    assert min(map(len, csv_texts[:2])) > csv_layouts.SMALL_FILE_BYTES
    numbered_df = with_record_numbers(
        materialize(read_fields(spark, str(tmp_path), list("abc")))
    )
    file_index_expr = r"int(regexp_extract(source_file, '(\\d+)%20', 1))"
    assert (
        sorted(tuples(numbered_df.selectExpr(file_index_expr, "source_record", *"abc")))
        == expected
    )


@pytest.mark.parametrize("small_bytes", [0, csv_layouts.SMALL_FILE_BYTES])
def test_parses_edge_case_headers_in_small_and_large_files(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(csv_layouts, "SMALL_FILE_BYTES", small_bytes)
    csv_texts = ["\r\n\r\nb,a\r\n1,2\r\n", '\N{BYTE ORDER MARK}"a","b"\n3,4\n']
    csv_texts += [',"x""\n,",5" b,a,b\n,,,5,6', "", "a,b"]
    for file_index, csv_text in enumerate(csv_texts):
        (tmp_path / f"{file_index}.csv").write_bytes(csv_text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"b,a\r\n7,8\r\n"))
    actual = read_fields(spark, str(tmp_path), ["a", "b"]).select("a", "b")
    assert_same_rows(actual, [("2", "1"), ("3", "4"), ("5", "6"), ("8", "7")])


def test_reads_headers_from_hadoop_only_filesystem_without_full_scan(spark, tmp_path):
    mount_conf = {"fs.viewfs.mounttable.feeds.link./inbox": tmp_path.as_uri()}
    session = clone_session(spark, mount_conf)
    input_dir = "viewfs://feeds/inbox"
    (tmp_path / "small.csv").write_text("tmdbId,movieId,userId,rating\n1,2,3,4\n")
    with open(tmp_path / "large.csv", "w", newline="") as large_file:
        large_file.write(
            "movieId,userId,note,rating,tmdbId\r\n"
            + f"5,6,{'x' * 500},7,8\r\n" * 100_000
        )

    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(
            stats.getBytesRead() for stats in statistics if stats.getScheme() == "file"
        )

    bytes_before = get_bytes_read()
    layouts = csv_layouts.detect_file_layouts(
        session, input_dir, ["tmdbId"], multiline=False
    )
    assert get_bytes_read() - bytes_before < (tmp_path / "large.csv").stat().st_size / 2
    assert_same_rows(layouts.select("positions", "crlf"), [([1], False), ([5], True)])
    links = read_links(session, input_dir, CsvDialect(multiline=False))
    assert_same_rows(
        links.groupBy("item_id", "catalog_id").count(), [(2, 1, 1), (5, 8, 100_000)]
    )
    ratings = read_ratings(session, input_dir).groupBy("user_id", "item_id", "rating")
    assert_same_rows(ratings.count(), [(3, 2, 4.0, 1), (6, 5, 7.0, 100_000)])


def test_only_crlf_files_with_quoted_trailing_cr_use_python_fallback(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "lf.csv").write_bytes(b'a\n"1\r"\n')
    (tmp_path / "crlf.csv").write_bytes(b'a\r\n"1\r\n2"\r\n')
    (tmp_path / "tricky.csv").write_bytes(b'a\r\n"1\r"\r\n')
    for small_bytes in (0, 100):
        monkeypatch.setattr(csv_layouts, "SMALL_FILE_BYTES", small_bytes)
        layouts = csv_layouts.detect_file_layouts(spark, str(tmp_path), ["a"])
        actual = layouts.selectExpr(
            "split_part(source_file, '/', -1)", "crlf", "quoted_cr"
        )
        expected = [
            ("lf.csv", False, False),
            ("crlf.csv", True, False),
            ("tricky.csv", True, True),
        ]
        assert_same_rows(actual, expected)


def test_huge_file_is_split_only_if_records_are_single_line(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_layouts, "SMALL_FILE_BYTES", 100)
    monkeypatch.setattr(csv_layouts, "HUGE_FILE_BYTES", 1000)
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "2000"})
    base_text = make_csv_text(
        "ab", [(i, ['a,"b"', " tea ", ""][i % 3]) for i in range(600)], "\r\n"
    )
    suffixes = ["\r\n", '1,"two\r\nlines"\r\n', '5" x,"two\r\n",5"\r\n', " \r\n"]
    csv_texts = [
        base_text.replace("\r", ""),
        *(base_text + suffix for suffix in suffixes),
    ]
    for file_index, csv_text in enumerate(csv_texts):
        (tmp_path / f"{file_index}.csv").write_bytes(csv_text.encode())
    actual = sorted(tuples(read_fields(session, str(tmp_path), ["a", "b"])))
    assert [row[3:] for row in actual] == [
        row for text in csv_texts for row in parse_with_csv_module(text, "ab")
    ]
    assert {file[-5:] for file, offset, *_ in actual if offset} == {"0.csv", "1.csv"}


def test_record_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "a.csv").write_text(
        "a\r\n" + "".join(f"{i}\r\n\r\n" for i in range(1, 1500))
    )
    fields_df = materialize(
        read_fields(session, str(tmp_path), ["a"], CsvDialect(multiline=False))
    )
    numbered_df = with_record_numbers(fields_df).select("a", "source_record")
    assert_same_rows(numbered_df, [(str(i), i) for i in range(1, 1500)])
