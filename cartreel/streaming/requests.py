"""Streaming jobs that serve title requests from stored models with exactly-once semantics."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from cartreel.operators.rating_model import RatingModel
from cartreel.operators.requests import (
    NUM_RECOMMENDATIONS,
    CANDIDATE_POOL_SIZE,
    TitleSearch,
    collect_candidate_lists,
    rerank_pools,
)
from cartreel.operators.tfidf import TextModel
from cartreel.sources.scratch import materialize
from cartreel.sources.versions import AppendTable, LayeredTable
from cartreel.streaming.batches import StreamJob

_CANDIDATE_SCHEMA = "catalog_id bigint, rank int, neighbor_id bigint, score double"


class _RequestJob(StreamJob):
    """Base class for jobs that deduplicate and serve title requests.

    Spark's state store retains every request id, since a duplicate can arrive arbitrarily late.
    Candidate pools are cached per requested film, so text similarity is computed only for new
    seed films.
    """

    table = "title_requests"
    schema: str
    pool_size: int

    def __init__(self, spark: SparkSession, folder: str, text: TextModel) -> None:
        super().__init__(spark, folder)
        # Key the candidate cache by text model, since the job may be resumed with a different one.
        model_id = sha256(
            "".join(sorted(text.vectors.inputFiles())).encode()
        ).hexdigest()[:16]
        path = f"{folder}/pools/{model_id}"
        self.pools = LayeredTable(
            spark, path, _CANDIDATE_SCHEMA, ["catalog_id"], combine=lambda rows: rows
        )
        self.comparing = TitleSearch.of(text, self.pool_size)
        self.search = replace(self.comparing, neighbors=self._stored_neighbors)
        self.answers = AppendTable(spark, f"{folder}/answers", self.schema)

    def answer(self, seeded_requests: DataFrame) -> DataFrame:
        raise NotImplementedError

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["request_id"])

    def process(self, batch: DataFrame, label: str) -> None:
        seeded_requests = self.search.seed(materialize(batch, self.spark))
        self.answers.append(label, self.answer(seeded_requests))

    def result(self) -> DataFrame:
        return self.answers.read()

    def _stored_neighbors(self, seeds: DataFrame) -> DataFrame:
        seeds = materialize(seeds.distinct())
        uncached_seeds = materialize(
            seeds.join(self.pools.read(), "catalog_id", "left_anti")
        )
        if not uncached_seeds.isEmpty():
            self.pools.merge(
                f"seeds-{len(self.pools.versions)}",
                self.comparing.neighbors(uncached_seeds),
            )
        return self.pools.read().join(seeds, "catalog_id", "left_semi")


class SimilarTitlesJob(_RequestJob):
    """Write one row per request listing the most similar titles."""

    schema = "request_id bigint, seed_id bigint, catalog_ids array<bigint>, titles array<string>"
    pool_size = NUM_RECOMMENDATIONS

    def answer(self, seeded_requests: DataFrame) -> DataFrame:
        return collect_candidate_lists(
            seeded_requests, self.search.pools(seeded_requests)
        )


class HybridRecommendationsJob(_RequestJob):
    """Recommend similar films for each request, reranked by the user's predicted rating."""

    schema = (
        "request_id bigint, rank int, user_id bigint, catalog_id bigint, est double"
    )
    pool_size = CANDIDATE_POOL_SIZE

    def __init__(
        self, spark: SparkSession, folder: str, text: TextModel, ratings: RatingModel
    ) -> None:
        super().__init__(spark, folder, text)
        self.ratings = ratings

    def answer(self, seeded_requests: DataFrame) -> DataFrame:
        recommendations = rerank_pools(
            seeded_requests, self.search.pools(seeded_requests), self.ratings
        )
        return recommendations.select(
            "request_id", "rank", "user_id", "catalog_id", "est"
        )
