import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is not present")
    return folder


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    from bankpulse.session import shared_work_dir

    session = (
        SparkSession.builder.master("local[*]")
        .appName("bankpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Uses spark.checkpoint.dir when the session has one, else a fresh local folder.
    shared_work_dir(session)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
