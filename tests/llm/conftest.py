import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tickwarden import settings

_SHARED_FIXTURES = {"spark", "cramped", "sessions", "sample_dir", "data_root"}
_MAX_CONCURRENT_TESTS = 5


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with limits low enough that small inputs exercise the code paths for large datasets."""
    session = spark.newSession()
    session.conf.set(settings.MAX_BROADCAST_BYTES, "0")
    session.conf.set(settings.MAX_GROUP_ROWS, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def sessions(spark, cramped):
    return {"roomy": spark, "cramped": cramped}


@pytest.fixture(scope="session")
def outcomes(request) -> dict[str, Future]:
    """Run the selected tests that need only shared fixtures and return their futures by node id.

    The tests run concurrently because small Spark jobs spend most of their time waiting.
    """
    futures = {}
    with ThreadPoolExecutor(_MAX_CONCURRENT_TESTS) as pool:
        for item in filter(_needs_only_shared_fixtures, request.session.items):
            fixtures = {
                name: request.getfixturevalue(name) for name in _get_fixture_names(item)
            }
            futures[item.nodeid] = pool.submit(
                item.function, **fixtures, **_get_parameters(item)
            )
    return futures


@pytest.fixture(autouse=True)
def report_outcome(request):
    """Report the stored result of a test run by the `outcomes` fixture instead of running it again."""
    if _needs_only_shared_fixtures(request.node):
        future = request.getfixturevalue("outcomes")[request.node.nodeid]
        request.node.obj = lambda **kwargs: future.result()


def _needs_only_shared_fixtures(item) -> bool:
    return (
        item.path.parent == Path(__file__).parent
        and set() < _get_fixture_names(item) <= _SHARED_FIXTURES
    )


def _get_fixture_names(item) -> set[str]:
    return (
        inspect.signature(item.function).parameters.keys()
        - _get_parameters(item).keys()
    )


def _get_parameters(item) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}
