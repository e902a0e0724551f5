"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tallyhouse.session import BLOCK_ROWS_SETTING, build_session
from tests.awkward import write_tables

# Each Hypothesis example runs a Spark job, so use few examples with many values each.
settings.register_profile(
    "spark", deadline=None, max_examples=5, derandomize=True, database=None
)
settings.load_profile("spark")

# These settings make a few hundred rows exercise the code paths meant for billions.
STRESS_TEST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    BLOCK_ROWS_SETTING: "16",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tallyhouse-tests",
        master="local[4]",
        settings={
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            # A time zone with daylight saving exposes results that depend on the session zone.
            "spark.sql.session.timeZone": "Europe/London",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    for key, value in STRESS_TEST_CONFIG.items():
        spark.conf.set(key, value)
    yield
    for key in STRESS_TEST_CONFIG:
        spark.conf.unset(key)


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(small_dir, tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
