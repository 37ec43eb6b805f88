"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from shopgrade.session import start_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparison")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the SQL definitions on this folder of TEST_DATA_DIR, e.g. sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "shopgrade tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.sql.shuffle.partitions": "3",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set(
            "spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the small edge-case tables and return their input directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
