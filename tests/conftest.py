import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from martkit.operators.ordered import SLICE_ROWS_CONF
from martkit.session import start_session
from martkit.sources.scratch import CHECKPOINT_SETTING
from martkit.sources.warehouse import Warehouse
from tests.awkward import build_edge_case_tables
from tests.tables import write_tables

# Use a zone with daylight saving time to verify that no result depends on the session time zone.
TIME_ZONE = "America/New_York"

# The suite runs thousands of tiny jobs, which do not benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session whose low thresholds force salted joins and sliced groups on small data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SLICE_ROWS_CONF, "16")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_of(spark, tmp_path) -> Callable[..., Warehouse]:
    """Return a factory for the test's warehouse. Each call overwrites the raw tables."""

    def build_warehouse(**tables: list[dict]) -> Warehouse:
        data_dir = write_tables(tmp_path / "raw", **tables)
        return Warehouse.at(spark, data_dir, str(tmp_path / "warehouse"))

    return build_warehouse
