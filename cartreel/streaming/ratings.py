"""Streaming jobs that track the latest ratings and monitor model drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from cartreel.operators.ranking import first_per_group
from cartreel.operators.rating_model import (
    RATING_KEY,
    RatingModel,
    filter_valid_ratings,
)
from cartreel.sources.tables import SCHEMAS
from cartreel.sources.versions import LayeredTable, MergeTable, month_partition
from cartreel.streaming.batches import StreamJob

_SUM_COLUMN_TYPES = {
    "n_ratings": "bigint",
    "n_unknown": "bigint",
    "error": "double",
    "absolute_error": "double",
    "squared_error": "double",
}


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and item.

    Null timestamps are treated as oldest, and ties are broken by the higher rating.
    """
    return first_per_group(
        ratings, RATING_KEY, [desc_nulls_last("rated_at"), desc("rating")]
    )


class LatestRatingsJob(StreamJob):
    """Upsert the latest rating for each user and item.

    If ``expire`` is set, files superseded by this job are deleted after each batch. Leave it
    disabled if concurrent readers may still be using an earlier version of the table.
    """

    table = "ratings"

    def __init__(self, spark: SparkSession, folder: str, expire: bool = False) -> None:
        super().__init__(spark, folder)
        path = f"{folder}/current"
        schema = SCHEMAS["ratings"]
        self.current = LayeredTable(spark, path, schema, RATING_KEY, latest_ratings)
        self.expire = expire

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream)

    def process(self, batch: DataFrame, label: str) -> None:
        self.current.merge(label, latest_ratings(batch))
        if self.expire:
            self.current.expire()

    def result(self) -> DataFrame:
        return self.current.read()


def _aggregate_daily_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("rating_date").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES)
    )


class DailyErrorsJob(StreamJob):
    """Track a served model's daily error metrics for ratings at or after ``since``.

    The table stores sums rather than means, so late-arriving ratings can be added to their day.
    """

    table = "ratings"

    def __init__(
        self, spark: SparkSession, folder: str, model: RatingModel, since: str
    ) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.since = since
        schema = ", ".join(
            ["rating_date date", *map(" ".join, _SUM_COLUMN_TYPES.items())]
        )
        merge_key = ["rating_date"]
        partition = month_partition("rating_date")
        self.sums = MergeTable(
            spark, f"{folder}/sums", schema, merge_key, partition, _aggregate_daily_sums
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        since = lit(self.since).cast("timestamp_ntz")
        return filter_valid_ratings(stream).filter(col("rated_at") >= since)

    def process(self, batch: DataFrame, label: str) -> None:
        predictions = self.model.predict(batch).filter("mean is not null")
        errors = predictions.selectExpr(
            "date(rated_at) as rating_date",
            "1 as n_ratings",
            "if(known_user and known_item, 0, 1) as n_unknown",
            "est - rating as error",
            "abs(est - rating) as absolute_error",
            "(est - rating) * (est - rating) as squared_error",
        )
        self.sums.merge(label, _aggregate_daily_sums(errors))

    def result(self) -> DataFrame:
        return self.sums.read().selectExpr(
            "rating_date",
            "n_ratings",
            "n_unknown",
            "error / n_ratings as mean_error",
            "absolute_error / n_ratings as mae",
            "sqrt(squared_error / n_ratings) as rmse",
        )
