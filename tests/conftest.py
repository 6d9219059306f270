import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_tables
from txrisk import catalog
from txrisk.session import build_session
from txrisk.sources.folders import CHECKPOINT_SETTING

CONCURRENT_JOBS = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with a DST gap in March 2025 to expose any dependence on local time.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run many short jobs, which don't benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    return odd_tables.write_tables(directory, saved_models=odd_tables.saved_models())


@pytest.fixture
def data_dir(request):
    """Return the directory of the data fixture that the test is parametrized with."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started_jobs(request, spark):
    """Concurrently run the jobs in the ``job`` marks of the module's selected tests."""
    jobs = catalog.standard_jobs()
    tests = [item for item in request.session.items if item.module is request.module]
    job_keys = dict.fromkeys(
        mark.args for test in tests for mark in test.iter_markers("job")
    )

    def run_job(name, data_dir):
        return jobs[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {
        key: pool.submit(run_job, key[0], request.getfixturevalue(key[1]))
        for key in job_keys
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_jobs):
    """Return the Arrow table produced by the job in the test's ``job(name, data fixture)`` mark."""
    return started_jobs[request.node.get_closest_marker("job").args].result()
