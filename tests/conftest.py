import os

import pytest

from fallow.operators.ordering import WINDOW_SETTING
from fallow.session import build_session
from tests.support.messy import generate_messy_tables
from tests.support.side_by_side import run_marked_test
from tests.support.tables import settings, write_snapshot


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    return run_marked_test(pyfuncitem)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins and treat every group as too large for a single window."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", WINDOW_SETTING: "2"}
    ):
        yield


@pytest.fixture(params=["broadcast", "no_broadcast"])
def either_strategy(request):
    if request.param == "no_broadcast":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_folder):
    """A realistic snapshot with 3,000 accounts."""
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """A small snapshot with nulls, duplicates, cycles, hot keys and edge-case text."""
    return write_snapshot(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "messy", "messy-no_broadcast", "empty"])
def source(request):
    """Parametrize over all snapshots, running the messy one under both join strategies."""
    snapshot, *modes = request.param.split("-")
    for mode in modes:
        request.getfixturevalue(mode)
    return request.getfixturevalue(snapshot)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
