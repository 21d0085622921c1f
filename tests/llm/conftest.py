import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def session(spark) -> SparkSession:
    """Return a session with few shuffle partitions and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def odd_docs(session) -> DataFrame:
    return documents(session, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(session) -> DataFrame:
    return documents(session, [])
