import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from remitlake.session import build_session
from remitlake.storage.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


def pytest_collection_modifyitems(items):
    """Run regular tests first, then tests that wait on background results, then tests that change the JVM locale."""
    items.sort(
        key=lambda item: (
            "turkish_jvm" in item.fixturenames,
            "background_case" in item.fixturenames,
        )
    )


@pytest.fixture(scope="session", autouse=True)
def background_results(request):
    """Compute the selected tests' `background_case` parameters in a thread pool, using cores left idle by small jobs."""
    background_items = (
        item for item in request.session.items if "background_case" in item.fixturenames
    )
    cases = [item.callspec.params["background_case"] for item in background_items]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(3)
    yield {
        case: pool.submit(
            case.compute, get_fixture("spark"), get_fixture(f"{case.tables}_dir")
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "remitlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler; its overhead outweighs the benefit on small inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
