"""Shared Spark session and data directory fixtures, plus support for running tests concurrently."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import tables
from tests.support.work import recording_tables
from tightknit import build_session
from tightknit.settings import BLOCK_SIZE, BROADCAST_BYTES, TASK_ROWS

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.liveUpdate.period": "0",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark):
    """Return a session that forces large-input query plans on small data and uses a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "0")
    session.conf.set(BLOCK_SIZE.key, "4")
    session.conf.set(TASK_ROWS.key, "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(params=["spark", "large"])
def either(request):
    """Parametrize a test over the ``spark`` and ``large`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def tables_are_recorded():
    with recording_tables():
        yield


@pytest.fixture(scope="module", autouse=True)
def start_concurrent_tests(request, tmp_path_factory):
    """Submit all of the module's tests marked ``concurrent`` to a thread pool.

    On small inputs, query planning dominates the run time and leaves cores idle. Concurrent tests may use
    their parameters, ``either``, ``tmp_path`` and module- or session-scoped fixtures.
    """

    def resolve_argument(item, name):
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if name == "either":
            return request.getfixturevalue(parameters[name])
        if name == "tmp_path":
            return tmp_path_factory.mktemp("concurrent")
        return parameters[name] if name in parameters else request.getfixturevalue(name)

    pool = ThreadPoolExecutor(6)
    for item in request.session.items:
        if item.module is request.module and item.get_closest_marker("concurrent"):
            arguments = {
                name: resolve_argument(item, name)
                for name in inspect.signature(item.function).parameters
            }
            item.stash[_FUTURE_KEY] = pool.submit(item.function, **arguments)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for an already submitted test instead of running it again, and re-raise any exception."""
    if _FUTURE_KEY in pyfuncitem.stash:
        pyfuncitem.stash[_FUTURE_KEY].result()
        return True
    return None
