"""Resolve requested titles to films by exact or fuzzy matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    overlay,
    regexp_replace,
    reverse,
    sequence,
    substring,
)

from cartreel.functions.parsing import evaluate_once
from cartreel.operators.joins import lookup
from cartreel.operators.ranking import first_per_group
from cartreel.sources.scratch import materialize


def build_title_index(films: DataFrame) -> DataFrame:
    """Materialize one row per title, with its film count and the id of its first film."""
    return materialize(
        films.filter(col("title").isNotNull())
        .groupBy("title")
        .agg(
            count("*").alias("matches"),
            min_by("catalog_id", "row_no").alias("catalog_id"),
        )
    )


def resolve_titles(requests: DataFrame, title_index: DataFrame) -> DataFrame:
    """Deduplicate requests and left join the output of ``build_title_index`` on exact title."""
    distinct_requests = requests.select("request_id", "user_id", "title").distinct()
    return lookup(distinct_requests, title_index, ["title"], "left").fillna(
        {"matches": 0}
    )


def suggest_titles(requests: DataFrame, films: DataFrame) -> DataFrame:
    """Return the best fuzzy match in the catalog for each unresolved request, if any.

    Matching ignores case and whitespace and allows one edit: an insertion, deletion, substitution
    or adjacent transposition. Candidates are ranked by ``edits``, then by source order. They come
    from an equi-join on single-character deletion variants, which avoids a cross join.
    """
    catalog_titles = _with_normalized_title(films).selectExpr(
        "plain", "catalog_id", "row_no", "title as suggested_title"
    )
    variant_index = _deletion_variants(
        first_per_group(catalog_titles, ["plain"], ["row_no"])
    )
    unresolved = materialize(
        resolve_titles(requests, build_title_index(films)).filter("matches = 0")
    )
    query_variants = _deletion_variants(
        _with_normalized_title(unresolved.select("title").distinct())
    )
    candidates = lookup(
        query_variants.withColumnRenamed("plain", "typed"),
        materialize(variant_index),
        ["spelling"],
    )
    matches = candidates.filter(_within_one_edit(col("typed"), col("plain")))
    scored_matches = matches.withColumn("edits", expr("int(typed != plain)"))
    best_matches = first_per_group(scored_matches, ["title"], ["edits", "row_no"])
    suggestions = materialize(
        best_matches.select("title", "catalog_id", "suggested_title", "edits")
    )
    return lookup(unresolved.select("request_id", "title"), suggestions, ["title"])


def _with_normalized_title(df: DataFrame) -> DataFrame:
    """Add the lowercased title without whitespace as ``plain``, and drop blank titles."""
    normalized = regexp_replace(lower("title"), r"[\s\p{Z}]+", "")
    return df.withColumn("plain", evaluate_once(normalized)).filter("plain != ''")


def _deletion_variants(df: DataFrame) -> DataFrame:
    """Explode each ``plain`` title into itself and all of its single-character deletions."""
    exploded = df.withColumn("place", explode(sequence(lit(0), length("plain"))))
    variant_expr = (
        "concat(left(plain, place - 1), substr(plain, place + 1)) as spelling"
    )
    return exploded.selectExpr(*df.columns, variant_expr)


def _within_one_edit(query: Column, candidate: Column) -> Column:
    def is_transposed_at(position: Column) -> Column:
        return (
            overlay(query, reverse(substring(query, position, 2)), position, 2)
            == candidate
        )

    is_transposition = exists(sequence(lit(1), length(query)), is_transposed_at)
    return (levenshtein(query, candidate, 1) >= 0) | is_transposition
