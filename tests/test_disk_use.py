"""Tests that long-running jobs release disk space incrementally without changing their results."""

import time
from contextlib import suppress
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartreel.kernels.objectives import DampedBiases, JointBiases, ImplicitFeedback
from cartreel.operators import factorization
from cartreel.operators.factorization import factorize
from cartreel.session import SHUFFLE_BYTES_KEY, TASK_ENTRIES_KEY, clone_session
from cartreel.sources import scratch
from cartreel.sources.scratch import materialize
from cartreel.sources.versions import AppendTable, LayeredTable
from tests.shuffles import recorded_shuffles
from tests.support import assert_same_rows, make_df

CELLS = "user_id bigint, item_id bigint, weight double, value double, fold int"
COMMON_PARAMS = {"rank": 3, "regularization": 0.1, "seed": 0}
FOLD_SETTINGS = [
    DampedBiases(user_damping=1, item_damping=1, held_out=fold, **COMMON_PARAMS)
    for fold in range(2)
]


@pytest.fixture
def jobs(monkeypatch):
    """Record the optimized plan and path of each ``ReplaceableScratchTable`` write, by session."""
    writes_by_session = {}
    original_store = scratch.store

    def recording_store(df, path, spark=None):
        if "cartreel-latest" in path:
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            writes_by_session.setdefault(df.sparkSession, []).append((plan, Path(path)))
        return original_store(df, path, spark)

    monkeypatch.setattr(scratch, "store", recording_store)
    return writes_by_session


def test_materialize_removes_upstream_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    marker = uuid4().bytes
    start_time = time.time() - 1

    def shuffle_file_exists():
        for file in (
            f
            for root in disk_manager.localDirsString()
            for f in Path(root).glob("*/*.data")
        ):
            with suppress(FileNotFoundError):
                if (
                    file.stat().st_mtime > start_time
                    and marker[2:-2] in file.read_bytes()
                ):
                    return True
        return False

    shuffled_df = materialize(
        spark.range(3).withColumn("mark", lit(marker))
    ).repartition(2)
    assert materialize(shuffled_df).count() == 3
    for _ in range(50):
        if shuffle_file_exists():
            time.sleep(0.1)
    assert not shuffle_file_exists()
    assert shuffled_df.collect() and shuffle_file_exists()


@pytest.mark.parametrize(
    ("objectives", "iterations", "tolerance", "room", "steps", "waves"),
    [
        (FOLD_SETTINGS, 2, None, 25_000, 2, 1),
        ([ImplicitFeedback(**COMMON_PARAMS)], 1, None, 3_000, 1, 2),
        ([JointBiases(**COMMON_PARAMS)], 1, 0.9, 4_000, 1, 2),
    ],
)
def test_fit_over_shuffle_budget_splits_into_jobs_with_same_result(
    spark, jobs, objectives, iterations, tolerance, room, steps, waves
):
    rng = np.random.default_rng(0)
    values = rng.random((60, 12)) * (rng.random((60, 12)) < 0.25)
    # Every user rates the first item, which makes it a skewed key.
    values[:, 0] = 1.0
    rows = [
        (u, i, 1.0, value, (u + i) % 2)
        for (u, i), value in np.ndenumerate(values)
        if value
    ]
    baseline_session = clone_session(
        spark, {TASK_ENTRIES_KEY: str(10 * sum(o.width for o in objectives))}
    )
    limited_session = clone_session(baseline_session, {SHUFFLE_BYTES_KEY: str(room)})
    fits = [
        factorize(
            make_df(session, rows, CELLS), len(rows), objectives, iterations, tolerance
        )
        for session in (limited_session, baseline_session)
    ]
    for actual, expected in zip(*fits):
        assert_same_rows(actual, expected)
    plans, paths = zip(*jobs[limited_session])
    assert max(plan.count("solve(") for plan in plans) == steps
    assert len({path.name for path in paths}) == waves
    assert not any(path.exists() for path in paths)


def test_completed_fit_leaves_only_factors_on_disk(spark):
    rows = [(user, user % 7, 1.0, user % 5 + 1.0, user % 2) for user in range(60)]
    with scratch.scratch_scope(spark):
        scratch_dir = Path(
            scratch.new_scratch_path(spark, "unused").removeprefix("file:")
        ).parent
        user_factors_df, _ = factorize(
            make_df(spark, rows, CELLS), len(rows), FOLD_SETTINGS, 1
        )
        table_names = {
            file.relative_to(scratch_dir).parts[0]
            for file in scratch_dir.rglob("*.parquet")
        }
        assert user_factors_df.count() == len(rows)
    assert [name.split("-")[1] for name in table_names] == ["factors"]


def test_extra_waves_only_reshuffle_initial_vectors(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.enabled": "false", TASK_ENTRIES_KEY: "100"}
    )
    rows = [(i // 2, i % 47, 1.0, i % 5 + 1.0, 0) for i in range(800)]
    blocks = factorization._RatingBlocks.of(
        make_df(session, rows, CELLS), 800, [JointBiases(**COMMON_PARAMS)]
    )

    def measure_shuffle_bytes(num_waves):
        configured_blocks = replace(blocks, steps_per_job=1, waves=num_waves)
        with recorded_shuffles(session) as shuffles:
            configured_blocks.iterate(configured_blocks.start(), 1)
        return sum(shuffle.size for shuffle in shuffles if "payload" in shuffle.columns)

    # Each wave of the first half-step recomputes the initial vectors from the stored items.
    item_bytes_df = blocks.stored.filter("side = 1").selectExpr(
        "sum(length(ids) + length(payload) + 64)"
    )
    assert (
        measure_shuffle_bytes(4) - measure_shuffle_bytes(2)
        <= 2 * item_bytes_df.first()[0]
    )


@pytest.mark.parametrize("layered", [False, True])
def test_batch_write_removes_upstream_shuffle_files(spark, tmp_path, layered):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    session = clone_session(spark, {})
    marker = uuid4().bytes
    start_time = time.time() - 1
    session.conf.set(scratch._SHUFFLE_CLEANUP, "false")

    def shuffle_file_exists():
        for file in (
            f
            for root in disk_manager.localDirsString()
            for f in Path(root).glob("*/*.data")
        ):
            with suppress(FileNotFoundError):
                if (
                    file.stat().st_mtime > start_time
                    and marker[2:-2] in file.read_bytes()
                ):
                    return True
        return False

    shuffled_df = materialize(
        session.range(3).withColumn("mark", lit(marker))
    ).repartition(2)
    table_args = session, str(tmp_path), "id bigint, mark binary"
    table = (
        LayeredTable(*table_args, ["id"], lambda df: df)
        if layered
        else AppendTable(*table_args)
    )
    (table.merge if layered else table.append)("first", shuffled_df)
    for _ in range(50):
        if shuffle_file_exists():
            time.sleep(0.1)
    assert not shuffle_file_exists() and table.read().count() == 3
