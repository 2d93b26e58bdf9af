"""Spark session and data directory fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from cinefold import build_session, tune_session
from cinefold.operators.skew import GROUP_LIMIT_SETTING
from tests.awkward import generate_edge_case_tables
from tests.tables import make_four_film_catalog, write_tables

# Force small tables through the large-scale code paths: no automatic broadcast joins, a hot-key
# threshold of a few rows, and no partition coalescing. The time zone is far from UTC to verify
# that results do not depend on it.
STRESS_SETTINGS = {
    GROUP_LIMIT_SETTING: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    session = tune_session(spark.newSession())
    for key, value in STRESS_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def shuffling(spark) -> SparkSession:
    """Return a session that disables auto-broadcast and splits even tiny skewed partitions."""
    session = tune_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    return session


def _sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def small_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), **make_four_film_catalog())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
