"""Shared Spark session and test data fixtures."""

import os
from functools import partial
from pathlib import Path

import pytest

from lendloom.operators.frames import small_frame
from lendloom.session import create_session
from lendloom.sources.store import Store
from tests.made_up import generate_applicants_with_signal, write_dirty_skewed_copy

pytest.register_assert_rewrite("tests.support")

# Tests run many short jobs, so the JVM's optimizing JIT compiler is not worth its overhead.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    """Return the path to a dataset of about 250 labeled applicants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_folder() -> str:
    """Return the path to a dataset of about 2,500 labeled applicants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_folder(small_folder, tmp_path_factory) -> str:
    """Copy the small dataset, adding dirty values, duplicate rows and one hot applicant key."""
    return write_dirty_skewed_copy(small_folder, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def planted(spark):
    """Return clean synthetic applicants whose target depends on known columns."""
    return spark.createDataFrame(generate_applicants_with_signal(3000)).checkpoint()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return partial(small_frame, spark)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that results must be merged across partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
