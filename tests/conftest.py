import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from reconkit.location import Location
from reconkit.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.stopping import CommitFailureInjector
from tests.support import write_tables

# The tests run thousands of tiny jobs, for which the optimising JIT compiler only adds overhead.
FAST_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)

_executor = ThreadPoolExecutor(6)
_test_futures: dict[pytest.Item, Future] = {}


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Submit all of a module's ``concurrent`` tests to the thread pool when the first one runs.

    A single tiny job cannot saturate Spark. These tests share their fixtures, which must
    therefore have a wider scope than a single test.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if pyfuncitem not in _test_futures:
        for item in pyfuncitem.session.items:
            if item.module is pyfuncitem.module and item.get_closest_marker(
                "concurrent"
            ):
                params = item.callspec.params if hasattr(item, "callspec") else {}
                fixture_names = (
                    inspect.signature(item.function).parameters.keys() - params.keys()
                )
                fixtures = {
                    name: pyfuncitem._request.getfixturevalue(name)
                    for name in fixture_names
                }
                _test_futures[item] = _executor.submit(
                    item.function, **fixtures, **params
                )
    _test_futures.pop(pyfuncitem).result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "reconkit-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            # One test loses shuffle output far more often than a real cluster would.
            "spark.stage.maxConsecutiveAttempts": "100",
            # Allow sessions from different tests to share compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a time zone with DST, which must not affect timestamp_ntz values.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    _executor.shutdown(cancel_futures=True)
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the input directory for each test dataset, keyed by name."""
    return {
        "small": str(data_root / "sf0.01"),
        "medium": str(data_root / "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), 3, **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def stopper():
    injector = CommitFailureInjector(Location.create_json)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create_json", lambda *args: injector.commit(*args))
        yield injector
