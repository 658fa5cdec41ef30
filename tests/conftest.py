"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from stopclock.session import build_session
from stopclock.sources.folder import DataFolder
from tests.awkward_network import write_edge_case_network


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Disable the C2 JIT compiler, whose overhead outweighs the speedup on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Results must not depend on the session time zone, so use one with DST that is neither UTC nor the network's.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_network(path)
    return str(path)


@pytest.fixture
def output(spark, tmp_path):
    return DataFolder(spark, str(tmp_path / "output"))
