"""Shared fixtures: a local Spark session and the input datasets for job tests."""

import os
from pathlib import Path

import pytest

from arpent.catalog import jobs
from arpent.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import (
    FORCE_SHUFFLE_CONF,
    InputTables,
    session_settings,
    write_tables,
)

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.maxMetadataStringLength": "1000",
    "spark.log.level": "ERROR",
    "spark.ui.showConsoleProgress": "false",
    # Use a large UTC offset to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.001",
        help="'awkward' or folders in TEST_DATA_DIR, by commas",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    """Provide a local session that retries failed tasks, as a cluster would."""
    session = build_session("local[*,2]", SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )
    return InputTables(spark, data_dir, tmp_path_factory.mktemp("out"))


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory):
    """Provide each input dataset. For speed, jobs named by the selected tests are run concurrently up front."""
    if request.param == "awkward":
        dataset = request.getfixturevalue("awkward")
    else:
        dataset = InputTables(
            spark,
            request.getfixturevalue("sample_data") / request.param,
            tmp_path_factory.mktemp("out"),
        )
    dataset.run_ahead(
        name
        for name in jobs()
        if any(name in test.name for test in request.session.items)
    )
    return dataset


@pytest.fixture
def scattered(spark):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield
