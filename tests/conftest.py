import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.building import write_tables
from trailmill.plans.skew import MAX_GROUP_ROWS_SETTING, MAX_PAIRING_ROWS_SETTING
from trailmill.session import start_session

JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(
        "trailmill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # The tests run thousands of tiny tasks, so tune for fast JIT compilation and low memory churn.
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Use small Arrow batches so that tracks span batch boundaries.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def no_coalescing(spark) -> Iterator[None]:
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def tiny_limits(spark, no_broadcasts, no_coalescing) -> Iterator[None]:
    """Force large-scale plans on small data: hot-key handling, shuffle joins and multi-partition results."""
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "12", MAX_PAIRING_ROWS_SETTING: "4"}):
        yield


@pytest.fixture(params=["plain plan", "plan for hot keys"])
def either_plan(request) -> None:
    if request.param == "plan for hot keys":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(scope="session")
def small_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def store(tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes tables, given as `name=rows`, to a new directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture(scope="session")
def awkward_tables(store) -> str:
    return store(**awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(store) -> str:
    return store()


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
