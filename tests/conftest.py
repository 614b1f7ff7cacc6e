import os
from pathlib import Path

import pytest

from longshot.session import (
    CHECKPOINT_DIR,
    ENTRIES_PER_TASK,
    ROWS_PER_TASK,
    build_session,
    settings_changed,
)
from longshot.sources.dataset import Dataset
from tests.support import awkward
from tests.support.tables import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Tests run many short jobs, so the optimising JIT compiler is not worth its overhead.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            # Use a zone with DST to check that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "shared"))
    yield session
    session.stop()


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def dataset(spark, tmp_path_factory):
    """Return a factory that builds a ``Dataset`` from lists of rows keyed by table name."""
    return lambda **tables: Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("data"), **tables)
    )


@pytest.fixture
def tiny_tasks(spark):
    """Lower the per-task limits so that small groups exercise the large-group code path."""
    with settings_changed(spark, {ROWS_PER_TASK: "12", ENTRIES_PER_TASK: "12"}):
        yield


@pytest.fixture
def large_tables(monkeypatch):
    """Treat every table as large so that unchanged rows bypass the merge."""
    monkeypatch.setattr("longshot.sources.tables.is_small", lambda df: False)
