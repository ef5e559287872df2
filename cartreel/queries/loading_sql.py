"""DuckDB SQL for the input profiling queries."""

from cartreel.queries.baskets_sql import WITH_BASKETS
from cartreel.queries.catalog_sql import CATALOG_ID
from cartreel.sources.csv_feeds import CATALOG_TEXT_COLUMNS
from cartreel.sources.tables import SCHEMAS


def _column_profile(table: str, column_ddl: str) -> str:
    column, data_type = column_ddl.split()
    is_missing = f"{column} IS NULL" + (
        f" OR isnan({column})" if data_type == "double" else ""
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
       count(*) FILTER ({is_missing}) AS n_missing, n_missing > 0 AS has_missing
FROM {table}
"""


INPUT_NULL_PROFILE = "UNION ALL".join(
    _column_profile(table, column_ddl)
    for table in ("purchases", "film_metadata", "film_links", "ratings")
    for column_ddl in SCHEMAS[table].split(", ")
)


def _text(column: str) -> str:
    return f"nullif(nullif({column}, ''), 'NA')"


def _number(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


# Expected output of each feed's loader, computed from the source table without a CSV round trip.
_READ_BACK_EXPRS = {
    ("purchases", "dated"): {
        "member_id": "member_id",
        "purchase_date": "purchase_date",
        "item": _text("item"),
    },
    ("metadata", "film_metadata"): {
        "id_text": _text("catalog_id"),
        "catalog_id": CATALOG_ID,
        **{name: _text(name) for name in CATALOG_TEXT_COLUMNS},
        **{name: _number(name) for name in ("vote_count", "vote_average")},
    },
    ("links", "film_links"): {"item_id": "item_id", "catalog_id": CATALOG_ID},
    ("ratings", "ratings"): {
        "user_id": "user_id",
        "item_id": "item_id",
        "rating": _number("rating"),
    },
}

EXPORT_FEEDS_JOB = f"WITH {WITH_BASKETS}" + "UNION ALL".join(
    f"""
SELECT '{feed}' AS feed, unnest(['lf', 'crlf']) AS line_end, '{name}' AS column_name,
       count(*) AS records, count(v) AS n_values, count(DISTINCT v) AS n_distinct,
       coalesce(sum(length(v::TEXT)) FILTER (typeof(v) = 'VARCHAR'), 0)::BIGINT AS n_chars
FROM (SELECT {expr} AS v FROM {table})
"""
    for (feed, table), columns in _READ_BACK_EXPRS.items()
    for name, expr in columns.items()
)
