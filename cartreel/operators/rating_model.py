"""Matrix factorization rating model: global mean + user bias + item bias + factor dot product."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cartreel.functions.arrays import dot
from cartreel.functions.parsing import finite_or_null
from cartreel.operators.joins import lookup
from cartreel.session import run_concurrently
from cartreel.sources.buckets import BucketedTable, write_bucketed
from cartreel.sources.scratch import materialize
from cartreel.sources.versions import VersionLog

ENTITY_KINDS = ("user", "item")
RATING_KEY = ["user_id", "item_id"]
FACTORS_SCHEMA = "id bigint, n_ratings bigint, bias double, factors array<double>"


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for fitting a model. ``rank=0`` fits biases only.

    Each bias is a damped mean: ``user_damping`` or ``item_damping`` pseudo-ratings at the global
    mean shrink it toward 0 (Koren, 2010).

    A ``joint`` fit instead learns biases and factors together. The loss per rating is the squared
    error plus ``regularization`` times the squared L2 norm of its user and item parameters. Rounds
    of ``iterations`` repeat until neither side can reduce the loss by the fraction ``tolerance``.
    """

    rank: int = 8
    regularization: float = 0.1
    iterations: int = 8
    seed: int = 7
    user_damping: float = 10.0
    item_damping: float = 25.0
    bias_passes: int = 1
    lowest: float = 1.0
    highest: float = 5.0
    joint: bool = False
    tolerance: float = 0.002

    def baseline(self, mean: float | None) -> float:
        """Return the mean, or the midpoint of the rating scale if there were no ratings."""
        return (self.lowest + self.highest) / 2 if mean is None else mean

    def damping(self, kind: str) -> float:
        return self.user_damping if kind == "user" else self.item_damping

    def clip(self, estimate: Column) -> Column:
        """Clip an estimate to the rating scale, preserving nulls."""
        lower_clipped = when(estimate < self.lowest, self.lowest)
        return lower_clipped.when(estimate > self.highest, self.highest).otherwise(
            estimate
        )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings with non-null ids and a finite value. Does not deduplicate."""
    has_ids = col("user_id").isNotNull() & col("item_id").isNotNull()
    return ratings.filter(has_ids & finite_or_null(col("rating")).isNotNull())


@dataclass(frozen=True)
class RatingModel:
    """The global mean plus materialized ``users`` and ``items`` tables in ``FACTORS_SCHEMA``.

    A model fitted on no ratings has no mean and predicts the midpoint of the rating scale.
    """

    mean: float | None
    users: DataFrame
    items: DataFrame
    settings: ModelSettings

    @property
    def baseline(self) -> float:
        """The estimate for an unknown user and an unknown item, before clipping."""
        return self.settings.baseline(self.mean)

    def side(self, kind: str) -> DataFrame:
        return self.users if kind == "user" else self.items

    def rows(self) -> DataFrame:
        """Return the model as a single DataFrame with one row per user and per item."""
        mean = lit(self.mean).cast("double").alias("mean")
        users, items = (
            self.side(kind).withColumn("kind", lit(kind)) for kind in ENTITY_KINDS
        )
        return users.unionByName(items).select(
            "kind", "id", "n_ratings", mean, "bias", "factors"
        )

    def attach(self, df: DataFrame, kind: str) -> DataFrame:
        """Add ``known_KIND``, ``KIND_bias`` (0 if unknown) and ``KIND_factors`` (null if unknown)."""
        factors = self.side(kind).selectExpr(
            f"id {kind}_id",
            f"true known_{kind}",
            f"bias {kind}_bias",
            f"factors {kind}_factors",
        )
        joined = lookup(df, factors, [f"{kind}_id"], "left")
        return joined.fillna({f"known_{kind}": False, f"{kind}_bias": 0.0})

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the clipped prediction ``est`` and its components to ``user_id, item_id`` rows.

        Null or unknown ids contribute 0, so no row is dropped and no estimate is null.
        User or item factors already added by ``attach`` are not joined again.
        """
        for kind in ENTITY_KINDS:
            if f"{kind}_factors" not in pairs.columns:
                pairs = self.attach(pairs, kind)
        interaction = coalesce(dot(col("user_factors"), col("item_factors")), lit(0.0))
        estimate = (
            self.baseline + col("user_bias") + col("item_bias") + col("interaction")
        )
        return (
            pairs.withColumns(
                {"mean": lit(self.mean).cast("double"), "interaction": interaction}
            )
            .withColumn("est", self.settings.clip(estimate))
            .drop("user_factors", "item_factors")
        )

    def save(self, path: str, label: str = "trained") -> RatingModel:
        """Publish the model as the latest version under ``path`` and return the reloaded model."""
        spark = self.users.sparkSession
        with VersionLog(spark, path).write(label) as draft:
            outputs = (
                (self.side(kind), f"{draft.path}/{kind}") for kind in ENTITY_KINDS
            )
            run_concurrently(
                spark, *(partial(write_bucketed, *output, "id") for output in outputs)
            )
            draft.notes = {"mean": self.mean, "settings": asdict(self.settings)}
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load the latest committed version under ``path``."""
        return PublishedModel(spark, path).whole()


class PublishedModel:
    """A saved model, pinned to the latest committed version at the time it is opened."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        versions = VersionLog(spark, path)
        self._spark = spark
        self._folder = versions.latest()
        self._notes = versions.latest_notes()

    def whole(self) -> RatingModel:
        reader = self._spark.read.schema(FACTORS_SCHEMA)
        return self._with_sides(
            *(reader.parquet(f"{self._folder}/{kind}") for kind in ENTITY_KINDS)
        )

    def part_for(self, user_ids: DataFrame, item_ids: DataFrame) -> RatingModel:
        """Load the model for the given users and items only, without shuffling the factor tables."""

        def fetch_factors(kind: str, ids: DataFrame) -> DataFrame:
            return materialize(
                BucketedTable.open(self._spark, f"{self._folder}/{kind}").fetch(ids)
            )

        jobs = (
            partial(fetch_factors, kind, ids)
            for kind, ids in zip(ENTITY_KINDS, (user_ids, item_ids))
        )
        return self._with_sides(*run_concurrently(self._spark, *jobs))

    def _with_sides(self, users: DataFrame, items: DataFrame) -> RatingModel:
        settings = ModelSettings(**self._notes["settings"])
        return RatingModel(self._notes["mean"], users, items, settings)
