from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from cartreel.queries.listing import all_queries
from cartreel.session import BROADCAST_BYTES_KEY, TASK_ENTRIES_KEY, build_session
from cartreel.sources.scratch import scratch_scope
from tests.support import get_data_dir

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.001", help="the folder that whole analyses read"
    )
    parser.addoption(
        "--as-if-large", action="store_true", help="run them without broadcasts"
    )


def make_no_broadcast_session(spark: SparkSession, task_entries: int) -> SparkSession:
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TASK_ENTRIES_KEY, str(task_entries))
    return session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "cartreel-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "6g",
            # The tables are tiny, so the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Without checksum files, Hadoop starts half as many chmod processes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.log.level": "ERROR",
        },
    )
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session with broadcasts disabled and tiny tasks to simulate large inputs."""
    return make_no_broadcast_session(spark, task_entries=60)


@pytest.fixture(params=["spark", "cramped"])
def any_spark(request) -> SparkSession:
    """Parametrize a test over the small-data and large-data code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tables(pytestconfig) -> str:
    return get_data_dir(pytestconfig.getoption("tables"))


@pytest.fixture(scope="session")
def result(spark, tables, request):
    """Yield a function that returns a query's result as an Arrow table, given its name.

    The queries needed by the selected tests are submitted up front and run concurrently, since a
    single query leaves most cores idle.
    """
    session = (
        make_no_broadcast_session(spark, 5000)
        if request.config.getoption("as_if_large")
        else spark
    )

    def run_query(name):
        with scratch_scope(session):
            return all_queries()[name](session, tables).toArrow()

    marks = (
        mark for test in request.session.items for mark in test.iter_markers("needs")
    )
    with ThreadPoolExecutor(6) as pool:
        query_names = dict.fromkeys(name for mark in marks for name in mark.args)
        futures = {name: pool.submit(run_query, name) for name in query_names}
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)
