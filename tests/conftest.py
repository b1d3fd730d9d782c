import os
from pathlib import Path

import pytest

from pledgemill.operators.joins import BROADCAST_SETTING
from pledgemill.session import build_session
from tests.support import awkward
from tests.support.frames import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving to expose timestamp shifts."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    rows_by_table = {name: [] for name in awkward.tables()}
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), rows_by_table)


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to exercise the join strategy used for large tables."""
    with settings(
        spark, {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
