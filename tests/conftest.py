import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import wraps
from pathlib import Path

import pytest

from quotemill.session import build_session
from quotemill.sources.table import Table
from tests.odd_tables import write_edge_case_tables
from tests.support import INJECTED_FAILURES, Stop

_CONCURRENT_RUN_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to sample tables with about 150 assets."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Path to sample tables with about 15 assets."""
    return _sample_folder("sf0.001")


@pytest.fixture
def source(tmp_path) -> str:
    """Temporary path for source tables written by the test."""
    return str(tmp_path / "source")


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    """Path to small edge-case tables with nulls, NaNs, duplicates, ties and malformed payloads."""
    source = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(source, seed=1)
    return source


@pytest.fixture(params=["sample", "odd_source"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def side_by_side(request):
    """Run ``compute(name)`` concurrently for all cases of a test parametrized by ``name``; return this case's result.

    On small tables a job mostly waits for Spark's scheduler, so running several at once saves minutes.
    """

    def get_result(compute):
        if _CONCURRENT_RUN_KEY not in request.node.stash:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[_CONCURRENT_RUN_KEY] = pool.submit(
                            compute, item.callspec.params["name"]
                        )
        return request.node.stash[_CONCURRENT_RUN_KEY].result()

    return get_result


@pytest.fixture(autouse=True)
def stoppable_writes(monkeypatch):
    """Patch table writes to raise ``Stop`` for tables registered in ``INJECTED_FAILURES``."""

    def with_failure_injection(write):
        @wraps(write)
        def write_or_raise(table, *args, **kwargs):
            if (
                table.root.path.removeprefix("file:"),
                table.spec.name,
            ) in INJECTED_FAILURES:
                raise Stop
            write(table, *args, **kwargs)

        return write_or_raise

    for method in ("rewrite_days", "append_new", "merge"):
        monkeypatch.setattr(
            Table, method, with_failure_injection(getattr(Table, method))
        )
