import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tickwarden.settings import build_session

_MAX_CONCURRENT_CASES = 6


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tickwarden-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny stages, so the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use an unusual time zone to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def case_pool(spark):
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_CASES)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, case_pool) -> Callable:
    """Provide a runner that returns the result of `case(session, name)` for a test parametrised by `name`.

    Small Spark jobs spend most of their time waiting, so the first case submits all selected cases to run
    concurrently, each in its own session.
    """
    pool, futures = case_pool

    def run_in_new_session(
        case: Callable[[SparkSession, str], object], name: str
    ) -> object:
        return case(spark.newSession(), name)

    def run_case(case: Callable[[SparkSession, str], object]) -> object:
        for item in request.session.items:
            if (
                getattr(item, "function", None) is request.function
                and item.nodeid not in futures
            ):
                futures[item.nodeid] = pool.submit(
                    run_in_new_session, case, item.callspec.params["name"]
                )
        return futures[request.node.nodeid].result()

    return run_case
