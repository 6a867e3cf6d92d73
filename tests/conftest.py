"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from spikesieve.operators.chunks import MIN_CHUNK_SETTING
from spikesieve.scratch import SMALL_INPUT_SETTING
from spikesieve.session import create_local_session, settings
from tests.odd_floor import write_empty_tables, write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def floor_dir() -> str:
    """Return the path to the standard dataset: a week of logs from about twenty test machines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_chunks(spark):
    """Treat every input as large, and split each series into chunks of a few rows."""
    with settings(spark, {SMALL_INPUT_SETTING: "0", MIN_CHUNK_SETTING: "7"}):
        yield


@pytest.fixture(params=["whole", "cut"])
def either_layout(request):
    """Run a test once on unchunked series and once on series split into small chunks."""
    if request.param == "cut":
        request.getfixturevalue("tiny_chunks")


@pytest.fixture(params=["floor", "odd"])
def data_dir(request, spark):
    """Yield the standard dataset, or the edge-case dataset with tiny chunks and a DST time zone."""
    if request.param == "floor":
        yield request.getfixturevalue("floor_dir")
        return
    request.getfixturevalue("tiny_chunks")
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        yield request.getfixturevalue("odd_dir")
