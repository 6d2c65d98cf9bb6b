"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from lotledger.session import session_builder
from lotledger.settings import MAX_ROWS_PER_KEY, settings
from tests.odd_tables import write_fuzz_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated tables with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small tables with many NULLs, duplicates, ties and malformed values."""
    return write_fuzz_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["plain", "hot"])
def any_route(request, spark):
    """Run a test twice: with default settings, and treating keys with over four rows as hot."""
    with settings(spark, {MAX_ROWS_PER_KEY: "4"} if request.param == "hot" else {}):
        yield
