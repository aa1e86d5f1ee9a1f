"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from flightlag.session import build_session
from flightlag.storage.scratch import SMALL_TABLE_SETTING
from tests.builders import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "flightlag-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_is_small(spark):
    """Force every operator to use its large-table code path."""
    spark.conf.set(SMALL_TABLE_SETTING, "0")
    yield
    spark.conf.unset(SMALL_TABLE_SETTING)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
