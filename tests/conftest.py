"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from bugsift.session import build_session
from tests.odd_tables import build_edge_case_tables
from tests.support import Tables, stored_tables, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="",
        help="check the jobs on this folder of TEST_DATA_DIR, or on 'empty' tables, instead of the built odd rows",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to amortize the overhead of the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tables(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Tables:
    """Return small edge-case tables, unless ``--tables`` selects another dataset."""
    dataset_name = request.config.getoption("--tables", "")
    if dataset_name == "empty":
        return request.getfixturevalue("empty_tables")
    if dataset_name:
        return stored_tables(dataset_name)
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def sample_tables() -> Tables:
    """Return sample tables large enough to train a model."""
    return stored_tables("sf0.01")
