import inspect
import os
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from backshop.plans.session import TASK_ROWS_KEY, build_session
from tests.awkward import EdgeCaseShopGenerator
from tests.support import LARGE_DATA_CONF, add_rows, session_with

# Fixtures that modify or capture process-wide state, or that manage their own concurrency.
SERIAL_FIXTURES = {"capsys", "monkeypatch", "side_by_side"}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Fail on any join without a condition, in every test and job.
        "spark.sql.crossJoin.enabled": "false",
        # On local disk, the default manager and checksums spawn a process for nearly every small file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny queries, for which the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tight(spark):
    """Return a session with large-data query plans, a low hot-key threshold and a DST transition in the test data."""
    conf = {
        TASK_ROWS_KEY: "3",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return session_with(spark, LARGE_DATA_CONF | conf)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample shops")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables():
    return EdgeCaseShopGenerator(seed=int(os.environ.get("TEST_SEED", "2"))).tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_tables, tmp_path_factory):
    return add_rows(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def started_checks(tmp_path_factory):
    # Create the base temp directory up front, because its lazy initialization is not thread-safe.
    tmp_path_factory.getbasetemp()
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_checks):
    """Run `check(job)` concurrently for all selected cases of this test and return the current case's result.

    Small Spark jobs are dominated by single-threaded query planning, so running them concurrently is much faster.
    """
    pool, futures = started_checks

    def run(check):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, item.callspec.params["job"])
        return futures[request.node.nodeid].result()

    return run


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run a module's Spark tests concurrently. They share all fixtures except `tmp_path`."""

    def can_run_concurrently(item):
        fixture_names = set(item.fixturenames)
        return (
            item.module is pyfuncitem.module
            and "spark" in fixture_names
            and not fixture_names & SERIAL_FIXTURES
        )

    def resolve_argument(item, name):
        if name == "tmp_path":
            return request.getfixturevalue("tmp_path_factory").mktemp("test")
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        return parameters[name] if name in parameters else request.getfixturevalue(name)

    if not can_run_concurrently(pyfuncitem):
        return None
    request = pyfuncitem._request
    pool, futures = request.getfixturevalue("started_checks")
    if pyfuncitem.nodeid not in futures:
        for item in filter(can_run_concurrently, request.session.items):
            arguments = {
                name: resolve_argument(item, name)
                for name in inspect.signature(item.function).parameters
            }
            futures[item.nodeid] = pool.submit(item.function, **arguments)
        wait(futures.values())
    futures[pyfuncitem.nodeid].result()
    return True
