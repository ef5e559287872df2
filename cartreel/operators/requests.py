"""Batch "similar films" recommendations by title, with optional reranking by a rating model.

Seed films are deduplicated, so each is searched once however many requests reference it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct, when

from cartreel.functions.numbers import score_desc
from cartreel.operators.catalog import DETAIL_COLUMNS
from cartreel.operators.joins import fits_broadcast, lookup
from cartreel.operators.neighbors import (
    ExcludeMode,
    NeighborIndex,
    explode_neighbors,
    varied_neighbor_rows,
)
from cartreel.operators.ranking import top_k
from cartreel.operators.rating_model import RatingModel
from cartreel.operators.similarity import film_families
from cartreel.operators.tfidf import TextModel
from cartreel.operators.titles import resolve_titles, build_title_index
from cartreel.session import run_concurrently
from cartreel.sources.scratch import materialize

CANDIDATE_POOL_SIZE = 25
NUM_RECOMMENDATIONS = 10


@dataclass(frozen=True)
class TitleSearch:
    """A catalog search that is built once and reused across request DataFrames.

    A request's *seed* is the film its title resolves to, and the seed's candidate *pool* is its
    nearest neighbors. Each field is a function of a DataFrame of keys, which may have duplicates.
    ``titles`` and ``details`` return materialized rows of ``build_title_index`` and
    ``film_details`` that include those keys. ``neighbors`` maps seeds, keyed by ``catalog_id``, to
    rows in the format of ``explode_neighbors``.
    """

    titles: Callable[[DataFrame], DataFrame]
    neighbors: Callable[[DataFrame], DataFrame]
    details: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(
        cls,
        model: TextModel,
        pool_size: int = CANDIDATE_POOL_SIZE,
        exclude: ExcludeMode = "first",
    ) -> TitleSearch:
        """Build a search that computes description similarity for the seeds on demand."""
        title_index, neighbor_index = run_concurrently(
            model.films.sparkSession,
            lambda: build_title_index(model.films),
            lambda: NeighborIndex.of(model, pool_size, exclude),
        )
        return cls.over(
            model.films,
            title_index,
            lambda seeds: explode_neighbors(neighbor_index.lists(seeds)),
        )

    @classmethod
    def over(
        cls,
        films: DataFrame,
        title_index: DataFrame,
        neighbors_fn: Callable[[DataFrame], DataFrame],
    ) -> TitleSearch:
        """Build a search that joins requests to the full materialized catalog and title index."""
        return cls(lambda _: title_index, neighbors_fn, lambda _: film_details(films))

    def seed(self, requests: DataFrame) -> DataFrame:
        """Materialize one row per request with its ``seed_id``, null if the title is unknown."""
        resolved = resolve_titles(requests, self.titles(requests.select("title")))
        return materialize(
            resolved.selectExpr("request_id", "user_id", "catalog_id as seed_id")
        )

    def pools(self, seeded: DataFrame) -> DataFrame:
        """Materialize each distinct seed's candidate pool, with ``text_rank`` and film details."""
        seeds = seeded.select(col("seed_id").alias("catalog_id")).dropna()
        pools = self.neighbors(seeds).selectExpr(
            "catalog_id as seed_id",
            "rank as text_rank",
            "neighbor_id as catalog_id",
            "score",
        )
        return materialize(
            lookup(pools, self.details(pools.select("catalog_id")), ["catalog_id"])
        )

    def candidates(self, seeded: DataFrame) -> DataFrame:
        """Return one row per resolved request and candidate film."""
        return lookup(
            seeded.filter("seed_id is not null"), self.pools(seeded), ["seed_id"]
        )

    def similar(self, requests: DataFrame) -> DataFrame:
        """Return each request's candidates ranked by similarity. Unknown titles yield no rows."""
        return self.candidates(self.seed(requests)).selectExpr(
            "request_id", "text_rank as rank", "seed_id", "catalog_id", "title", "score"
        )


def film_details(films: DataFrame) -> DataFrame:
    """Select each film's display columns and ``item_id``, the join key for ratings."""
    return films.select("catalog_id", "item_id", *DETAIL_COLUMNS)


def recommend_similar(
    requests: DataFrame,
    model: TextModel,
    k: int = NUM_RECOMMENDATIONS,
    exclude: ExcludeMode = "first",
) -> DataFrame:
    """Return the ``k`` most similar titles for each request. Unknown titles yield no rows."""
    return TitleSearch.of(model, k, exclude).similar(requests)


def recommend_diverse(
    requests: DataFrame, model: TextModel, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Like ``recommend_similar``, but keep one film per family and exclude the seed's family."""
    title_index, families = run_concurrently(
        requests.sparkSession,
        lambda: build_title_index(model.films),
        lambda: materialize(film_families(model).drop("family_size")),
    )
    neighbors_fn = partial(varied_neighbor_rows, model, families, k=k)
    return TitleSearch.over(model.films, title_index, neighbors_fn).similar(requests)


def rerank(
    candidates: DataFrame, ratings: RatingModel, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each request's top ``k`` candidates by predicted rating for its user.

    Similarity only selects the candidates and breaks ties. Already rated films are not excluded.
    """
    order_by = [score_desc("est"), "text_rank"]
    return top_k(ratings.predict(candidates), ["request_id"], order_by, k).select(
        "request_id",
        "rank",
        "user_id",
        "text_rank",
        "catalog_id",
        *DETAIL_COLUMNS,
        "est",
    )


def rerank_pools(
    seeded: DataFrame,
    pools: DataFrame,
    ratings: RatingModel,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Join seeded requests to their materialized pools and ``rerank`` the resulting candidates.

    Factors too large to broadcast are attached to the requests and pools before that join fans
    out, so they are never shuffled once per candidate.
    """
    resolved = seeded.filter("seed_id is not null")
    if not fits_broadcast(ratings.users):
        resolved = materialize(ratings.attach(resolved, "user"))
    if not fits_broadcast(ratings.items):
        pools = ratings.attach(pools, "item")
    return rerank(lookup(resolved, pools, ["seed_id"]), ratings, k)


def recommend_hybrid(
    requests: DataFrame,
    text_model: TextModel,
    ratings: RatingModel,
    pool_size: int = CANDIDATE_POOL_SIZE,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Retrieve similar films for each request and rerank them by the user's predicted rating."""
    search = TitleSearch.of(text_model, pool_size)
    seeded = search.seed(requests)
    return rerank_pools(seeded, search.pools(seeded), ratings, k)


def collect_candidate_lists(seeded: DataFrame, pools: DataFrame) -> DataFrame:
    """Return one row per request with its candidates as arrays, empty for an unknown title."""
    ranked_films = sort_array(collect_list(struct("text_rank", "catalog_id", "title")))
    candidate_lists = pools.groupBy("seed_id").agg(ranked_films.alias("films"))
    return lookup(seeded, candidate_lists, ["seed_id"], "left").selectExpr(
        "request_id",
        "seed_id",
        "coalesce(films.catalog_id, array()) as catalog_ids",
        "coalesce(films.title, array()) as titles",
    )


def compute_exposure(
    requests: DataFrame, model: TextModel, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Count how often each film is requested and recommended, computing one list per seed."""
    search = TitleSearch.of(model, k)
    seeded = search.seed(requests)
    request_counts = seeded.groupBy("seed_id").agg(count("*").alias("requested"))
    requested = col("requested")
    impressions = materialize(
        search.pools(seeded)
        .join(request_counts, "seed_id")
        .groupBy("catalog_id")
        .agg(
            F.sum(requested).alias("recommended"),
            F.sum(when(col("score") == 0, requested)).alias("as_filler"),
            F.min("text_rank").alias("best_rank"),
        )
    )
    total_impressions = impressions.agg(F.sum("recommended")).first()[0] or 1
    return (
        model.films.select("catalog_id")
        .join(
            request_counts.withColumnRenamed("seed_id", "catalog_id"),
            "catalog_id",
            "left",
        )
        .join(impressions, "catalog_id", "left")
        .fillna(0, ["requested", "recommended", "as_filler"])
        .withColumn("share", col("recommended") / total_impressions)
    )
