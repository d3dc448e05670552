"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from mudcast.runtime import get_session
from tests.awkward_inputs import write_edge_case_inputs

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one far from both UTC and the trails' local time.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = get_session("local[*,2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the smallest sample dataset, or skip if unset. Tests on synthetic data still run."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder that holds sf0.001")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small dataset in which nearly every row is an edge case, and return its path."""
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that tests on small inputs exercise partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
