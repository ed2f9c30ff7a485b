"""Shared fixtures for the Spark session and the shop datasets."""

import os
from pathlib import Path

import pytest

from alluvia.operators.ordered import MIN_SLICE_ROWS_CONF
from alluvia.session import build_session
from tests.awkward import generate_edge_case_tables, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a zone with daylight saving time to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("alluvia tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(setting):
    """Lower the minimum slice size so that small test inputs trigger key slicing."""
    setting(MIN_SLICE_ROWS_CONF, 4)


@pytest.fixture(scope="session")
def sample_shops() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample shops", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(sample_shops) -> str:
    return str(sample_shops / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(sample_shops) -> str:
    return str(sample_shops / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"), {})
