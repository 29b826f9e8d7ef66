import os

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; set TEST_DATA_DIR to run the tests."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tabkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # spark.checkpoint.dir is read from the session; when it is unset, the library
    # takes a fresh temporary folder (local mode only)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_checked(request):
    """The mid-size tables and, when present, the small copy with nulls, repeated
    rows and repeated keys."""
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder
