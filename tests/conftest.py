import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from spokecast.session import build_session
from spokecast.sources import folders
from spokecast.sources.workspace import CHECKPOINT_DIR_KEY
from tests.network import write_edge_case_network


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone is neither UTC nor the network's, since results must not depend on it."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset, or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write all input tables for a small network that covers the edge cases, and return their directory."""
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_network(directory)
    return str(directory)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides a Spark config value."""

    @contextmanager
    def override_conf(key: str, value: str):
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)

    return override_conf


@pytest.fixture
def without_broadcasts(configured):
    """Disable automatic broadcast joins to exercise the join strategies used for very large networks."""
    with configured("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def stop_before_publishing():
    """Return a context manager that fails a job after it writes to the named output but before it publishes."""
    return partial(_simulate_publish_failure, published=False)


@pytest.fixture
def stop_after_publishing():
    """Return a context manager that fails a job immediately after it publishes to the named output."""
    return partial(_simulate_publish_failure, published=True)


@contextmanager
def _simulate_publish_failure(output_name: str, published: bool):
    create_marker = folders.create_marker

    def create_marker_or_fail(spark, path: str) -> None:
        is_commit_marker = f"/{output_name}/_versions/" in path and not path.endswith(
            ".started"
        )
        if published or not is_commit_marker:
            create_marker(spark, path)
        if is_commit_marker:
            raise OSError("simulated stop")

    with mock.patch.object(
        folders, "create_marker", create_marker_or_fail
    ), pytest.raises(Exception, match="simulated stop"):
        yield
