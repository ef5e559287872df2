"""Helpers for recording shuffle metrics and building a synthetic catalog for shuffle tests."""

from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

import numpy as np
from pyspark.sql import DataFrameWriter

from cartreel.session import BROADCAST_BYTES_KEY, TASK_ENTRIES_KEY, clone_session
from tests.support import make_df

NUM_FILMS = 400


class ShuffleStats(NamedTuple):
    columns: list[str]
    rows: int
    size: int


def make_large_catalog(spark):
    """Build a catalog whose ids are broadcastable but whose terms exceed broadcast and task limits."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = clone_session(
        spark, conf | {BROADCAST_BYTES_KEY: "12000", TASK_ENTRIES_KEY: "8000"}
    )
    words = np.random.default_rng(0).integers(4000, size=(NUM_FILMS, 40))
    words[:5] = words[0]
    rows = [
        (n, NUM_FILMS - n, " ".join(f"w{word}" for word in film_words))
        for n, film_words in enumerate(words)
    ]
    return make_df(
        session, rows, "catalog_id bigint, row_no bigint, description string"
    )


@contextmanager
def recorded_shuffles(session):
    """Record shuffle metrics for every Parquet write in ``session``. AQE must be disabled."""
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def collect_shuffles(node):
        if node.nodeName() == "Exchange":
            metrics = (
                node.longMetric(n).value()
                for n in ("shuffleRecordsWritten", "dataSize")
            )
            shuffles.append(ShuffleStats(list(node.schema().fieldNames()), *metrics))
        for child_index in range(node.children().size()):
            collect_shuffles(node.children().apply(child_index))

    def record_and_write(writer, *args, **kwargs):
        if writer._spark is session:
            plan = writer._df._jdf.queryExecution().executedPlan()
            plan.execute().count()
            collect_shuffles(plan)
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles
