from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tickloom.operators.ordered import SLICE_ROWS_SETTING
from tickloom.session import build_session, scoped_conf
from tickloom.streaming.replay import DELIVERY_ROWS_SETTING


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": 8, "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session with an unusual time zone and low row limits, so small inputs hit large-data code paths."""
    conf = {
        SLICE_ROWS_SETTING: 60,
        DELIVERY_ROWS_SETTING: 900,
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with scoped_conf(spark, conf):
        yield spark


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_market()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
