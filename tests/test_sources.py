"""Tests for CSV feeds, output directories and versioned tables. Malformed files are synthetic."""

import csv
import io
import os
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from cartreel.session import clone_session
from cartreel.sources.csv_feeds import CsvDialect, read_fields, read_ratings
from cartreel.sources.inputs import Csv, read_input
from cartreel.sources.scratch import materialize, scratch_scope, get_scratch_root
from cartreel.sources.tables import table_path
from cartreel.sources.versions import AppendTable, LayeredTable, MergeTable, VersionLog
from tests.support import assert_same_rows, get_data_dir, make_df, write_tables


def write_csv_feed(tmp_path, feed, *bodies):
    files = [(file_id, feed, body) for file_id, body in enumerate(bodies, 1)]
    return write_tables(tmp_path, csv_files=[*files, (-1, "other", "a,b\n1,2\n")])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_trailing_carriage_return_in_quoted_field_is_preserved(spark, tmp_path, end):
    lines = [
        "a,b",
        '1,"tea\r"',
        "",
        "2,tea",
        '"jam\r"',
        '"jam\r",',
        '3,"\r\n\r"',
        '4,"\r"',
        "5,",
    ]
    (tmp_path / "first.csv").write_bytes("".join(line + end for line in lines).encode())
    (tmp_path / "other.csv").write_bytes(b'b,a\nsalt,"6\r"\n')
    expected = [
        ("1", "tea\r"),
        ("2", "tea"),
        *[("jam\r", None)] * 2,
        ("3", "\r\n\r"),
        ("4", "\r"),
    ]
    actual = read_fields(spark, str(tmp_path), ["a", "b"]).select("a", "b")
    assert_same_rows(actual, [*expected, ("5", None), ("6\r", "salt")])


def test_read_fields_matches_python_csv_module(spark, tmp_path):
    columns = [
        "Member_number",
        "Date",
        "itemDescription",
        "id",
        "overview",
        "title",
        "vote_count",
    ]
    columns += ["movieId", "tmdbId", "userId", "rating"]
    expected = []
    for file in pq.read_table(
        table_path(get_data_dir("sf0.01"), "csv_files")
    ).to_pylist():
        (tmp_path / f"{file['file_id']}.csv").write_bytes(file["body"].encode())
        for record in csv.DictReader(io.StringIO(file["body"], newline="")):
            fields = map(record.get, columns)
            expected.append(
                tuple(None if text in ("", "NA") else text for text in fields)
            )
    assert_same_rows(
        read_fields(spark, str(tmp_path), columns).select(*columns), expected
    )


def test_large_non_multiline_csv_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    lines = "".join(f"{i % 5},{i},{i * 2}\r\n" for i in range(2000))
    (tmp_path / "ratings.csv").write_bytes(f"rating,userId,movieId\r\n{lines}".encode())
    actual = read_ratings(session, str(tmp_path), CsvDialect(multiline=False))
    assert actual.select("source_offset").distinct().count() > 3
    expected = [(i, i * 2, float(i % 5)) for i in range(2000)]
    assert_same_rows(actual.select("user_id", "item_id", "rating"), expected)


def test_csv_metadata_row_numbers_follow_input_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n9\n8\n")
    (tmp_path / "b.csv").write_text("title,id\nlonger file,3\nx,5\ny,4\n")
    actual = read_input(spark, Csv(str(tmp_path)), "film_metadata").select(
        "row_no", "catalog_id"
    )
    assert_same_rows(actual, list(enumerate([9, 8, 3, 5, 4], 1)))


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(KeyboardInterrupt), VersionLog(spark, path).write(
        "a/b.1"
    ) as pending:
        spark.range(5).write.parquet(pending.path)
        raise KeyboardInterrupt
    assert AppendTable(spark, path, "id bigint").read().isEmpty()
    for _ in range(2):
        AppendTable(spark, path, "id bigint").append("a/b.1", spark.range(2))
    assert_same_rows(AppendTable(spark, path, "id bigint").read(), [(0,), (1,)])


def test_merge_rewrites_only_affected_partitions(any_spark, tmp_path):
    spark, schema = any_spark, "key int, n bigint"

    def open_table():
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("n").alias("n")).filter("n != 0")

        return MergeTable(
            spark, str(tmp_path), schema, ["key"], col("key") % 3, sum_by_key
        )

    assert open_table().merge("first", make_df(spark, [(0, 1), (1, 1), (2, 1)], schema))
    unaffected_files = open_table().read(["0"]).inputFiles()
    second_batch = make_df(spark, [(1, 5), (4, 1), (2, -1)], schema)
    assert open_table().merge("second", second_batch)
    assert not open_table().merge("second", second_batch)
    assert open_table().merge("empty", second_batch.limit(0))
    assert open_table().read(["0"]).inputFiles() == unaffected_files
    assert_same_rows(open_table().read(), [(0, 1), (1, 6), (4, 1)])
    first_version = open_table().versions.folders()[0]
    assert open_table().superseded() == [
        f"{first_version}/part=1",
        f"{first_version}/part=2",
    ]


def test_layered_table_writes_only_deltas_and_compacts_layers(any_spark, tmp_path):
    def open_table():
        def get_latest_per_key(df):
            return df.groupBy("key").agg(F.max("batch").alias("batch"))

        return LayeredTable(
            any_spark,
            str(tmp_path),
            "key bigint, batch int",
            ["key"],
            get_latest_per_key,
        )

    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    def make_batch(batch_id, *key_range):
        return f"batch-{batch_id}", any_spark.range(*key_range).selectExpr(
            "id key", f"{batch_id} batch"
        )

    open_table().merge(*make_batch(0, 20_000))
    open_table().merge(*make_batch(1, 0, 20_000, 200))
    assert count_rows_on_disk() == 20_100
    table = open_table()
    for batch_id in range(2, LayeredTable.FAN_IN + 1):
        table.merge(*make_batch(batch_id, 0, 20_000, 200))
    assert len(table.superseded()) == LayeredTable.FAN_IN
    table.expire()
    assert table.superseded() == table.versions.folders()[1:2]
    assert count_rows_on_disk() == 20_200
    assert not open_table().merge(*make_batch(2, 5))
    counts = open_table().read().groupBy("batch").count()
    assert_same_rows(counts, [(0, 19_900), (LayeredTable.FAN_IN, 100)])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
        assert get_scratch_root(spark).removeprefix("file:") in scoped_file
    assert not os.path.exists(scoped_file.removeprefix("file:"))
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_cloned_session_inherits_parent_config(spark):
    parent = clone_session(spark, {"fs.made.up": "kept"})
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "1g"
    )
    child = clone_session(parent, {"spark.sql.shuffle.partitions": "77"})
    assert child.conf.get("fs.made.up") == "kept"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (child, parent)] == [
        "77",
        "8",
    ]
