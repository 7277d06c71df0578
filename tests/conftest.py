"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the tables for each scale factor."""

import os

import pytest

from fitloom.session import create_spark_session
from tests import awkward_tables, planted_tables

EDGE_CASES = "awkward"
SYNTHETIC = "planted"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=EDGE_CASES,
        help=f"comma-separated data folders to check exact queries on; '{EDGE_CASES}' is built by the tests",
    )
    parser.addoption(
        "--learn-from",
        default=f"{SYNTHETIC},sf0.01",
        help=f"comma-separated data folders to train models on; '{SYNTHETIC}' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    for fixture, option in (("tables", "tables"), ("data_dir", "learn_from")):
        if fixture in metafunc.fixturenames:
            metafunc.parametrize(
                fixture,
                metafunc.config.getoption(option).split(","),
                indirect=True,
                scope="session",
            )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow two attempts per task so that failures are retried, as on a cluster.
    session = create_spark_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory):
    """Each of the data folders named by ``--learn-from``."""
    if request.param != SYNTHETIC:
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    output_dir = tmp_path_factory.mktemp(SYNTHETIC)
    planted_tables.write_synthetic_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the data directory for the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    """Build a multi-file copy of the smallest tables with edge-case rows and hot keys, and return its path."""
    output_dir = tmp_path_factory.mktemp(EDGE_CASES)
    awkward_tables.write_edge_case_tables(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def tables(request):
    """Return the data directory for query tests, parametrized by ``--tables``."""
    if request.param == EDGE_CASES:
        return request.getfixturevalue("awkward_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
