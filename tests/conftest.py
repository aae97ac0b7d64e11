"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory of captured datasets."""

import os
from contextlib import nullcontext
from pathlib import Path

import pytest

from mimicwatch import Watchlist
from mimicwatch.session import build_local_session
from mimicwatch.sources.brands import read_brands
from mimicwatch.sources.warehouse import Warehouse
from tests.support.awkward import awkward_tables
from tests.support.failures import RETRY_SETTINGS, losing_executors
from tests.support.tables import DataSet, write_tables

BUILT_DATA_SETS = {"awkward": awkward_tables, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.01,awkward",
        help="where whole jobs are checked: folders of TEST_DATA_DIR, 'awkward' or 'empty'",
    )
    parser.addoption(
        "--lose-executors",
        action="store_true",
        help="kill tasks and discard shuffle output at random while the tests run",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data-sets").split(",")
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(pytestconfig):
    inject_failures = pytestconfig.getoption("--lose-executors")
    session = build_local_session(settings=RETRY_SETTINGS if inject_failures else None)
    session.sparkContext.setLogLevel("OFF")
    # This time zone has a DST transition in the captured month; results must not depend on it.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    with losing_executors(session) if inject_failures else nullcontext():
        yield session


@pytest.fixture(scope="session")
def captured():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request, captured, tmp_path_factory):
    if request.param not in BUILT_DATA_SETS:
        return DataSet(captured / request.param)
    return write_tables(
        tmp_path_factory.mktemp(request.param), **BUILT_DATA_SETS[request.param]()
    )


@pytest.fixture(scope="session")
def watchlist(spark):
    return Watchlist(read_brands(spark))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
