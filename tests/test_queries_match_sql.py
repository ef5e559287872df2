"""Tests that each query with a reference SQL statement returns the same rows as that SQL in DuckDB."""

from importlib import import_module

import pytest

from cartreel.queries.listing import all_queries
from tests.support import assert_same_rows, connect_duckdb

SQL_BY_QUERY = {
    name: sql
    for name, query in all_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.mark.parametrize(
    "name", [pytest.param(n, marks=pytest.mark.needs(n)) for n in SQL_BY_QUERY]
)
def test_query_matches_reference_sql(result, tables, name):
    expected = connect_duckdb(tables).sql(SQL_BY_QUERY[name]).to_arrow_table()
    assert len(expected) > 0
    assert_same_rows(result(name), expected)
