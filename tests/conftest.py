import os
from pathlib import Path

import pytest

from songwire.schemas import TABLES
from songwire.session import build_session
from songwire.settings import StreamSettings
from tests.awkward import awkward_tables
from tests.building import add_rows, as_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "songwire-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            # Test inputs are too small to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Keep the working directory off the workers' sys.path, so task code must be shipped.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Use a large, fractional-hour UTC offset: results must not depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward_tables().items():
        add_rows(data_dir, table_name, rows[::2])
        add_rows(data_dir, table_name, rows[1::2])
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLES:
        add_rows(data_dir, table_name, [])
    return data_dir


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(checkpoint=str(tmp_path / "checkpoints"), drain=True)


@pytest.fixture
def as_if_large(spark):
    with as_large(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
