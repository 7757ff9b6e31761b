"""Shared fixtures: one Spark session and the sample, messy and empty data directories."""

import os

import pytest

from ordermart.session import build_session
from tests.marketplace import make_dirty_tables, write_tables

SPARK_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # These three settings only reduce the startup overhead of many very small jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", {**SPARK_SETTINGS, **checkpoint_conf})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return a function that resolves a sample dataset name to its path."""
    return lambda name: os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir(samples):
    return samples("sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **make_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "messy", "empty"])
def data_dir(request):
    """Parametrize a test over the three data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
