import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from keelwatch import limits
from keelwatch.session import CHECKPOINT_SETTING, build_session
from tests.helpers import create_session
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "keelwatch-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Spark session that disables broadcast joins and treats most groups as skewed."""
    return create_session(
        spark,
        {
            limits.MAX_BROADCAST_BYTES_KEY: "-1",
            limits.MAX_GROUP_ROWS_KEY: "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


@pytest.fixture(params=["spark", "cramped"])
def either(request):
    """Run a test with both sessions, for operators whose plan depends on input size."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    """Directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small input tables with dirty, edge-case data."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def started_cases():
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases):
    """Run a check concurrently for all of a test's parameter sets and wait for the current one.

    Jobs on small tables leave most cores idle, so this greatly speeds up tests with many cases.
    """
    pool, futures = started_cases

    def run_concurrently(check):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    return run_concurrently
