"""Shared fixtures for the Spark session and source folders."""

import os

import pytest

from studyloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.examples import EXAMPLE_TABLES
from tests.support import write_source


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    return build_session("local[*, 2]", settings)


@pytest.fixture(scope="session")
def sample_source():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_source():
    """Return a source large enough to measure the accuracy of estimates and models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def example_source(tmp_path):
    """Create a per-test source folder that the test can safely add files to."""
    return write_source(tmp_path / "example", **EXAMPLE_TABLES)


@pytest.fixture
def target(tmp_path):
    """Return a fresh warehouse path."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(set_conf):
    """Disable AQE coalescing so small data spans all shuffle partitions, as large data would."""
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
