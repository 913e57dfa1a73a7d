"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from playgauge.session import build_session
from tests import made_up
from tests.support import LARGE_TABLE_SETTINGS, settings

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="run the table tests on this folder of tables instead",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", None) or ["sf0.001", "odd"]
        metafunc.parametrize("data_dir", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark():
    """Create a local four-core session that retries a failed task once, to mimic task retries on a cluster."""
    session = build_session("local[4, 2]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


def resolve_data_dir(name: str) -> str:
    """Resolve ``name`` relative to ``TEST_DATA_DIR``, unless it is already an absolute path."""
    if not Path(name).is_absolute() and not os.environ.get("TEST_DATA_DIR"):
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.exit(message, pytest.ExitCode.USAGE_ERROR)
    return (
        name
        if Path(name).is_absolute()
        else str(Path(os.environ["TEST_DATA_DIR"]) / name)
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return resolve_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return resolve_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return resolve_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), n_files=3, **made_up.make_edge_case_tables()
    )


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def data_dir(request, spark):
    """Yield the requested sample with default settings, or edge-case data with the large-table code paths forced on."""
    if request.param == "odd":
        with settings(
            spark,
            {**LARGE_TABLE_SETTINGS, "spark.sql.session.timeZone": "Pacific/Auckland"},
        ):
            yield request.getfixturevalue("odd_dir")
    else:
        yield resolve_data_dir(request.param)
