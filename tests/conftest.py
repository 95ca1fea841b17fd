"""Shared fixtures for the Spark session and sample wikis."""

import os

import pytest

from linkloom import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--wikis",
        default="odd_rows,sf0.001",
        help="the wikis to run every query on: odd_rows, empty, or folders in TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "linkloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone to check that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Seoul",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return a function that maps a dataset size to its sample wiki directory."""
    return lambda size: f"{os.environ['TEST_DATA_DIR']}/{size}"


@pytest.fixture
def out(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")
