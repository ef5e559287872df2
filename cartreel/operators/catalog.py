"""Clean the film catalog and map it to the ratings.

Films have two id spaces: ``catalog_id`` in the metadata and ``item_id`` in the ratings. The links
table maps between them. ``row_no``, the position in the source file, is the tiebreaker throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, min_by, when

from cartreel.functions.films import description, genre_names, release_year
from cartreel.functions.parsing import finite_or_null, evaluate_once, safe_int
from cartreel.operators.joins import lookup
from cartreel.operators.ranking import first_per_group
from cartreel.sources.scratch import materialize

EDITABLE_COLUMNS = ["title", "overview", "tagline"]
DETAIL_COLUMNS = ["title", "vote_count", "vote_average", "year"]


def drop_malformed(df: DataFrame) -> DataFrame:
    """Cast ``catalog_id`` to an integer and drop the rows where the cast fails."""
    parsed = df.withColumn("catalog_id", evaluate_once(safe_int(col("catalog_id"))))
    return parsed.filter(col("catalog_id").isNotNull())


def malformed_rows(df: DataFrame) -> DataFrame:
    """Return the rows that ``drop_malformed`` drops, unchanged."""
    return df.filter(safe_int(col("catalog_id")).isNull())


def clean_films(metadata: DataFrame) -> DataFrame:
    """Deduplicate and parse films, keeping the first row; ``copies`` counts the source rows."""

    def first_value(column: str):
        return min_by(column, "row_no")

    return (
        drop_malformed(metadata)
        .groupBy("catalog_id")
        .agg(
            F.min("row_no").alias("row_no"),
            *(first_value(column).alias(column) for column in EDITABLE_COLUMNS),
            genre_names(first_value("genres")).alias("genres"),
            release_year(first_value("release_date")).alias("year"),
            finite_or_null(first_value("vote_count")).alias("vote_count"),
            finite_or_null(first_value("vote_average")).alias("vote_average"),
            count("*").alias("copies"),
        )
    )


def with_description(films: DataFrame, separator: str = "") -> DataFrame:
    """Replace overview and tagline with the ``description`` used by the text recommender."""
    text = description(col("overview"), col("tagline"), separator)
    return films.withColumn("description", text).drop("overview", "tagline")


def valid_links(links: DataFrame) -> DataFrame:
    """Return the links with a valid ``catalog_id``, which is not necessarily unique."""
    return drop_malformed(links).select("item_id", "catalog_id")


def primary_items(links: DataFrame) -> DataFrame:
    """Return the lowest ``item_id`` for each linked ``catalog_id``."""
    return (
        valid_links(links).groupBy("catalog_id").agg(F.min("item_id").alias("item_id"))
    )


def filter_linked_films(films: DataFrame, links: DataFrame) -> DataFrame:
    """Keep the linked films and add their primary ``item_id``, without join fan-out."""
    return films.join(primary_items(links), "catalog_id")


def linked_films(metadata: DataFrame, links: DataFrame) -> DataFrame:
    """Return the recommenders' candidate films with their display columns and descriptions."""
    films = with_description(filter_linked_films(clean_films(metadata), links))
    return films.select(
        "catalog_id", "row_no", "item_id", *DETAIL_COLUMNS, "description"
    )


def unlinked_films(metadata: DataFrame, links: DataFrame) -> DataFrame:
    """Return the cleaned films that have no link, with their descriptions."""
    films = clean_films(metadata).join(primary_items(links), "catalog_id", "left_anti")
    return with_description(films).select("catalog_id", "row_no", "description")


def id_map(links: DataFrame, films: DataFrame) -> DataFrame:
    """Return every link to one of the ``linked_films``, with its title and ``is_primary`` flag."""
    film_lookup = materialize(
        films.select("catalog_id", "title", col("item_id").alias("primary_item"))
    )
    return lookup(valid_links(links), film_lookup, ["catalog_id"]).selectExpr(
        "item_id", "catalog_id", "title", "item_id = primary_item as is_primary"
    )


def film_ratings(ratings: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Add ``catalog_id`` to the ratings from an ``id_map``, dropping unmatched ratings."""
    return lookup(
        ratings, materialize(id_mapping.select("item_id", "catalog_id")), ["item_id"]
    )


def audit_links(ratings: DataFrame, links: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the link status, rating count and distinct user count of each rated item."""
    item_counts = ratings.groupBy("item_id").agg(
        count("*").alias("n_ratings"), count_distinct("user_id").alias("n_users")
    )
    films = (
        drop_malformed(metadata)
        .select("catalog_id", lit(True).alias("found"))
        .distinct()
    )
    parsed = links.select("item_id", safe_int(col("catalog_id")).alias("catalog_id"))
    status = when(col("catalog_id").isNull(), "bad_link").when(col("found"), "ok")
    link_statuses = lookup(parsed, materialize(films), ["catalog_id"], "left").select(
        "item_id", "catalog_id", status.otherwise("no_film").alias("status")
    )
    audit = item_counts.join(link_statuses, "item_id", "left").fillna(
        {"status": "no_link"}
    )
    return audit.select("item_id", "catalog_id", "status", "n_ratings", "n_users")


def winning_edits(edits: DataFrame) -> DataFrame:
    """Return each film's latest edit, breaking ties by highest ``edit_id``. Nulls sort last."""
    return first_per_group(edits, ["catalog_id"], [desc("edited_at"), desc("edit_id")])
