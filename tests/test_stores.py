"""Tests for bucketed stores and applying catalog edits to them. The edits are synthetic."""

from datetime import datetime

import pytest
from cartreel.queries.common import read_catalog
from cartreel.sources import buckets, scratch
from cartreel.sources.buckets import BucketedTable, write_bucketed
from tests.films import LINKS, METADATA, STOP_WORDS
from tests.support import assert_same_rows, make_df, tuples

CATALOG = {
    "film_metadata": METADATA,
    "film_links": LINKS,
    "stop_words": [(w,) for w in STOP_WORDS],
}


def make_edit_row(edit_id, film, overview, day, removed=False):
    return (
        edit_id,
        film,
        f"Title {film}",
        overview,
        None,
        removed,
        datetime(2025, 1, day),
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_exchanges_above_bucketed_scans(plan: str) -> list[int]:
    """Count the Exchange nodes between each bucketed scan and the join that reads it."""
    lines, counts = plan.splitlines(), []
    for scan_idx in (i for i, line in enumerate(lines) if "Bucketed: true" in line):
        join_idx = max(i for i in range(scan_idx) if "Join" in lines[i])
        counts.append(sum("Exchange" in line for line in lines[join_idx:scan_idx]))
    return counts


def test_bucketed_table_opens_from_path_without_catalog_entry(
    cramped, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 4000)
    folder = f"{tmp_path}/it's a store"
    df = scratch.materialize(
        cramped.range(2000).selectExpr("string(id) key", "array(id) values")
    )
    write_bucketed(df, folder, "key")
    assert len(list(tmp_path.glob("*/part-*"))) > 3 and not cramped.catalog.listTables()
    keys_df = make_df(
        cramped, [("7",), ("7",), ("1999",), ("x",), (None,)], "asked string"
    )
    actual = BucketedTable.open(cramped, folder).fetch(keys_df)
    assert count_exchanges_above_bucketed_scans(get_executed_plan(actual)) == [0]
    assert_same_rows(actual, [("7", [7]), ("1999", [1999])])
